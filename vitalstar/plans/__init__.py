"""Batch jobs.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` is a
directory of ``<table>.parquet`` inputs or a warehouse, and is never modified. Jobs that write
output also take ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
