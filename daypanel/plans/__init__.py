"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``output``; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
