"""Partition readings by day, and compare their timestamps using bitmasks to avoid shuffling every reading.

A *time bucket* has 64 slots spaced 15 minutes apart and is identified by the first. Every timestamp, whether or not
it is aligned to the logging interval, maps to one slot in one bucket. One 64-bit mask per bucket therefore represents
a series' timestamps exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.times import DAY
from heliofleet.scaling import limits
from heliofleet.scaling.checkpoints import FIELD_BYTES, Measured
from heliofleet.scaling.joins import join_lookup

TIME_BUCKET = "_stretch"

_TIME_SINCE_EPOCH = "(reading_time - TIMESTAMP_NTZ'1970-01-01')"
_SLOT_INDEX = f"int(pmod({_TIME_SINCE_EPOCH} DIV INTERVAL 15 MINUTES, 64))"
_BUCKET_START = f"{_TIME_SINCE_EPOCH} - {_SLOT_INDEX} * INTERVAL 15 MINUTES"


def range_partition_by_day(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``day`` column and range-partition by day, series keys and time. Scans ``rows`` twice.

    This single shuffle serves both a grouping by those columns and a subsequent write partitioned by day. It keeps
    consecutive readings together, so they compress far better than with hash partitioning.
    """
    return rows.selectExpr("*", f"{DAY} AS day").repartitionByRange(
        "day", *keys, "reading_time"
    )


def hash_partition_by_day(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``day`` column and hash-partition by series keys and day. Scans ``rows`` once.

    Use this instead of :func:`range_partition_by_day` when no write partitioned by day follows.
    """
    return rows.selectExpr("*", f"{DAY} AS day").repartition(*keys, "day")


def dedup_window(keys: Sequence[str]) -> str:
    """Return the window spec that groups duplicates of a reading.

    It needs no further shuffle after :func:`range_partition_by_day` or :func:`hash_partition_by_day`.
    """
    return f"PARTITION BY {', '.join([*keys, 'reading_time', 'day'])}"


def build_time_masks(rows: DataFrame, keys: Sequence[str], **totals: str) -> DataFrame:
    """Compute the ``times`` bitmask and the given aggregates per series and bucket. Null times go to a null bucket."""
    buckets = rows.groupBy(*keys, *alias_exprs(**{TIME_BUCKET: _BUCKET_START}))
    return buckets.agg(
        *alias_exprs(times=f"bit_or(shiftleft(1L, {_SLOT_INDEX}))", **totals)
    )


def filter_by_time_masks(
    rows: DataFrame,
    masks: DataFrame | Measured,
    keys: Sequence[str],
    inside: bool = True,
) -> DataFrame:
    """Keep the ``rows`` whose series and time match the masks from :func:`build_time_masks`.

    With ``inside=False``, keep the unmatched rows instead.
    """
    bucketed = rows.selectExpr("*", f"{_BUCKET_START} AS {TIME_BUCKET}")
    joined = join_lookup(
        bucketed, masks, [*keys, TIME_BUCKET], spread_by="reading_time"
    )
    return joined.filter(
        f"coalesce(getbit(times, {_SLOT_INDEX}), 0) = {int(inside)}"
    ).select(*rows.columns)


def prefilter_by_time_masks(
    rows: DataFrame, masks: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and candidates for :func:`filter_by_time_masks`, without shuffling them.

    The masks are hashed and ORed into a table small enough to broadcast. As with a Bloom filter, false positives are
    possible but false negatives are not.
    """
    n_hash_slots = max(
        limits.get_broadcast_threshold(rows.sparkSession) // (3 * FIELD_BYTES), 1
    )
    hash_slot = alias_exprs(
        _slot=f"pmod(xxhash64({', '.join(keys)}, {TIME_BUCKET}), {n_hash_slots})"
    )
    merged_masks = masks.groupBy(*hash_slot).agg(*alias_exprs(times="bit_or(times)"))
    bucketed = rows.selectExpr("*", f"{_BUCKET_START} AS {TIME_BUCKET}").select(
        "*", *hash_slot
    )
    joined = bucketed.join(broadcast(merged_masks), "_slot", "left")
    is_set = f"getbit(times, {_SLOT_INDEX}) <=> 1"
    return joined.filter(f"NOT ({is_set})").select(*rows.columns), joined.filter(
        is_set
    ).select(*rows.columns)
