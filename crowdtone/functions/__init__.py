"""Column expressions for the text, time, location and sentiment rules shared by all operators."""
