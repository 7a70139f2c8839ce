"""Batch jobs. Each job takes a SparkSession and its input locations and returns a DataFrame.

``data`` is a directory containing ``<table>.parquet``, or a mapping from table names to paths or
DataFrames. Jobs that write artifacts take ``output`` and save each artifact in a versioned directory
under it.
"""
