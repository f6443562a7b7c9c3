"""Runnable jobs that connect sources, operators and sinks.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write output also
take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql``
module holds DuckDB reference queries that the tests compare with the matching job module's results.
"""
