"""Predefined queries that run the library against a data directory.

Every public query function in this package takes `(spark, data_dir)` and returns a DataFrame. The
directory contains the input tables as `<name>.parquet`. Dates and thresholds come from `standard`, and each
run writes any output to a new directory under `spark.checkpoint.dir`.
"""
