"""Batch jobs.

Each job takes a SparkSession and a ``source`` (a folder of Parquet tables, or any ``Tables``) and returns a
DataFrame. Jobs that write their result also take ``output``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``sql`` folder contains plain SQL reference implementations for the tests.
"""
