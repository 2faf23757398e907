"""Operators that turn a raw corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise, null text is
treated as empty, every row is a document even if its ID is null or duplicated, extra columns are ignored
or passed through regardless of their names, and empty input produces empty output.
"""
