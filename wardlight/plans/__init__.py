"""Ready-to-run queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` and is never written to: jobs that persist data
use a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent reference queries in
DuckDB SQL, and the tests compare the results.
"""
