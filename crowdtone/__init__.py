"""Lexicon-based sentiment analytics on archives and streams of short posts, built on PySpark."""
