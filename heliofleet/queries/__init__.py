"""Entry points for every analysis and job, taking ``(spark, data_dir)`` and, where applicable, ``settings``.

``data_dir`` is read-only and contains the input tables as ``<name>.parquet``. Jobs write to a scratch store in the
cluster's shared folder. Where possible, each function is paired with a DuckDB reference query over the same tables.
The reference query documents the expected result without any scaling optimisations, and the tests compare the two.
"""
