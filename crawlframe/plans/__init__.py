"""Batch queries and jobs, grouped by domain.

Each takes a Spark session and the input table directory, and returns its main result. Jobs that write files also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
