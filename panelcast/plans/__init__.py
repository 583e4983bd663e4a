"""Batch jobs.

Every job takes a Spark session and the input table directory, and returns a DataFrame. Jobs that
write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB reference queries for the tests.
"""
