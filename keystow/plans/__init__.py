"""Predefined jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Jobs that persist data write it to a new directory under ``spark.checkpoint.dir`` and return the
data read back from it. If a job can be expressed in SQL, the sibling ``<name>_sql`` module defines
the equivalent DuckDB query under the job's name in uppercase.
"""
