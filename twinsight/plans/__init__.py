"""Job entry points. Each takes a SparkSession and a data folder, and returns a DataFrame.

A data folder contains Parquet tables named ``<name>.parquet``; see ``sources.tables.SCHEMAS``. Jobs
write any output to ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Models are loaded from ``model_weights`` in ``model_dir``, which defaults to the data folder.
"""
