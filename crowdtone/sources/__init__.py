"""Input readers with explicit schemas, and retry-safe output writers."""
