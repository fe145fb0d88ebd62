"""Row-level Spark SQL expression builders for ``selectExpr`` and ``where``, plus two DataFrame helpers."""
