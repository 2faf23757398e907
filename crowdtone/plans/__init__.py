"""Batch jobs: each reads its inputs, composes operators and returns a DataFrame.

A job takes ``(spark, data)``, where ``data`` is a folder of input tables or a ``Locations``. Jobs
that write tables also take ``output``, the destination folder, which defaults to a new
folder under ``spark.checkpoint.dir``.
"""
