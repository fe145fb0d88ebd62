"""Helpers for building columns from SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, e.g. ``df.agg(*alias_exprs(n_rows="count(*)"))``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
