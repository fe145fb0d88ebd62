"""Broadcast and salted joins between a lookup table and a large table with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from heliofleet.scaling import limits
from heliofleet.scaling.checkpoints import Measured, checkpoint_with_stats

SHARD = "_shard"

# Only the most frequent keys are salted. Any other key holds less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 20_000
MAX_SHARDS = 20_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "inverter_id",
) -> DataFrame:
    """Join ``lookup``, which has few rows per key, onto ``rows`` without sending a hot key to a single task.

    The lookup's size is measured first. A small lookup is broadcast to avoid shuffling ``rows``. Otherwise ``rows``
    are counted per join key and the hot keys are salted.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        spread_by: Expression hashed to derive the salt. Must vary within a key and be deterministic across retries.
    """
    if not isinstance(lookup, Measured):
        lookup = checkpoint_with_stats(lookup)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup.rows), list(keys), how)
    return salted_join(
        rows, lookup.rows, keys, how, spread_by, rows.groupBy(*keys).count()
    ).drop(SHARD)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    key_counts: DataFrame,
    hashed: bool = False,
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating its lookup rows to every shard.

    The result keeps the ``SHARD`` salt column, so that grouping by it and the join keys needs no further shuffle.

    Args:
        key_counts: The row ``count`` for some or all of the keys. Estimates only affect partition balance.
        hashed: Use a shuffle hash join to avoid sorting ``rows``. Suitable when ``lookup`` is far smaller.
    """
    rows_per_shard = limits.group_rows(rows.sparkSession)
    counted_keys = [key for key in keys if key in key_counts.columns]
    shard_counts = (
        key_counts.filter(f"count > {rows_per_shard}")
        .orderBy(desc("count"))
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            *counted_keys,
            f"CAST(least(ceil(count / {rows_per_shard}), {MAX_SHARDS}) AS INT) AS _shards",
        )
    )
    hot_keys = checkpoint_with_stats(shard_counts)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        if hot_keys.n_rows:
            return (
                df.join(broadcast(hot_keys.rows), counted_keys, "left")
                .withColumn(SHARD, expr(salt_expr))
                .drop("_shards")
            )
        return (
            df.withColumn("_shards", lit(1))
            .withColumn(SHARD, expr(salt_expr))
            .drop("_shards")
        )

    # Rows with a null join key never match, so they can go to any shard.
    n_shards_expr = f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, {MAX_SHARDS}, coalesce(_shards, 1))"
    salted_rows = add_salt(rows, f"pmod(hash({spread_by}), {n_shards_expr})")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_shards, 1) - 1))"
    )
    return salted_rows.join(
        replicated_lookup.hint("shuffle_hash") if hashed else replicated_lookup,
        [*keys, SHARD],
        how,
    )


def broadcast_if_small(rows: DataFrame | Measured) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if they are small. Spark cannot predict an aggregate's size."""
    measured = rows if isinstance(rows, Measured) else checkpoint_with_stats(rows)
    return broadcast(measured.rows) if fits_broadcast(measured) else measured.rows


def fits_broadcast(measured: Measured) -> bool:
    """Return whether the measured size is within the broadcast threshold used by :func:`join_lookup`."""
    return measured.n_bytes <= limits.get_broadcast_threshold(
        measured.rows.sparkSession
    )
