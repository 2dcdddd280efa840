"""Batch jobs: each takes ``(spark, data)``, reads its tables and returns a DataFrame.

``data`` is a directory containing ``<table>.parquet``, or a mapping from table names to paths. Jobs that write
take an ``output_dir`` and overwrite their previous output there; by default they use a new directory under
``spark.checkpoint.dir``.

A job module's ``<module>_sql`` counterpart holds equivalent DuckDB reference queries. The tests compare the two.
"""
