"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that also write tables, logs or models accept a `target` directory. If it is omitted, they
write to a temporary directory under `spark.checkpoint.dir` that lasts until the application exits.
"""
