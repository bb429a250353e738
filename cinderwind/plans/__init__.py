"""Ready-to-run jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet input data sets and is treated as read-only. Intermediate topics,
tables, checkpoints and models are written to a new directory in the cluster's shared scratch space.
Use the CLI to run the same stages with custom paths.
"""
