"""Crash-recoverable updates to Parquet tables using a write-ahead journal.

Parquet has no transactions, so each change is fully written to a staging area and marked as staged before it is
published. A run that finds a staged but unpublished change publishes it before doing anything else.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from heliofleet.sources import filesystem
from heliofleet.sources.store import Store
from heliofleet.tables import Table

Entry = dict[str, Any]

# Name of the journal for appending whole plants to the base tables. Single-table journals use the table's name.
NEW_PLANTS = "new_plants"

SPARE_FILES = 64
SMALL_FILE_BYTES = 2**22


class Journal:
    """Manages the staging area and the staged and published markers for one type of change to a store."""

    def __init__(self, store: Store, name: str) -> None:
        self.staging = store.within(f"journal/{name}")

    def stage(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Write each table's rows to the staging area, overwriting data left by the last published change."""
        self.staging.replace_all(
            {
                Table(table.name, table.schema): rows
                for table, rows in dfs_by_table.items()
            }
        )

    def staged(self, table: Table) -> DataFrame:
        """Read the table's staged rows."""
        return self.staging.read(table)

    def last_staged(self) -> Entry | None:
        """Return the latest staged entry, whether or not it has been published."""
        return self._read("staged")

    def unfinished(self) -> Entry | None:
        """Return the entry that was staged but not fully published, if any."""
        staged = self.last_staged()
        return staged if staged != self._read("published") else None

    def mark_staged(
        self, days: Sequence[date] | None, batch_id: int | None = None
    ) -> Entry:
        """Mark staging as complete. This is the commit point: either this run or the next will publish the change."""
        iso_days = None if days is None else [day.isoformat() for day in days]
        entry = {"id": uuid.uuid4().hex, "days": iso_days, "batch_id": batch_id}
        self._write("staged", entry)
        return entry

    def mark_published(self, entry: Entry) -> None:
        """Record that the change has been applied to the target tables."""
        self._write("published", entry)

    def abandon(self) -> None:
        """Discard any pending change. Used when its target tables are being overwritten."""
        if entry := self.unfinished():
            self.mark_published(entry)

    def _read(self, marker: str) -> Entry | None:
        return filesystem.read_record(
            self.staging.spark, f"{self.staging.root}/{marker}.json"
        )

    def _write(self, marker: str, entry: Entry) -> None:
        filesystem.write_record(
            self.staging.spark, f"{self.staging.root}/{marker}.json", entry
        )


def rewrite(
    store: Store,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    days: Sequence[date] | None = None,
    batch_id: int | None = None,
) -> Sequence[date] | None:
    """Overwrite the table, or the given day partitions, with the result of applying ``transform`` to its rows.

    With a ``batch_id``, the change is applied exactly once even if the micro-batch is replayed, so it can safely
    increment stored counts. Returns the rewritten days; a replay returns those of the first attempt.
    """
    finish_rewrite(store, table)
    journal = Journal(store, table.name)
    last_entry = journal.last_staged()
    if batch_id is not None and last_entry and last_entry["batch_id"] == batch_id:
        return get_entry_days(last_entry)
    journal.stage({table: transform(store.read_or_empty(table, days))})
    journal.mark_staged(days, batch_id)
    finish_rewrite(store, table)
    return days


def upsert(store: Store, table: Table, rows: DataFrame, days: Sequence[date]) -> None:
    """Insert ``rows``, replacing existing rows with the same key. All rows must fall on ``days``."""
    rewrite(
        store,
        table,
        lambda existing: existing.join(rows, list(table.key), "left_anti").unionByName(
            rows
        ),
        days,
    )


def insert_new(
    store: Store, table: Table, rows: DataFrame, days: Sequence[date]
) -> None:
    """Append the ``rows`` whose key is not in the table, then compact day partitions with too many small files.

    All rows must fall on ``days``. The file limit grows with partition size, which bounds the amortized compaction
    cost per append. Large inputs should already be partitioned by day, as they are written without a shuffle.
    """
    finish_rewrite(store, table)
    store.append(table, store.absent(table, rows), gathered=True)
    sizes = {
        day: filesystem.get_folder_size(store.spark, f"{store.path(table)}/day={day}")
        for day in days
    }
    days_to_compact = [
        day
        for day, (n_files, n_bytes) in sizes.items()
        if n_files > SPARE_FILES + n_bytes / SMALL_FILE_BYTES
    ]
    if days_to_compact:
        rewrite(store, table, lambda existing: existing, days_to_compact)


def finish_rewrite(store: Store, table: Table) -> None:
    """Publish the table's pending change, if any. The table may be missing rows until this completes."""
    journal = Journal(store, table.name)
    entry = journal.unfinished()
    if entry is None:
        return
    days = get_entry_days(entry)
    if days is None:
        store.replace(table, journal.staged(table))
    else:
        store.replace_days(table, journal.staged(table), days)
    journal.mark_published(entry)


def get_entry_days(entry: Entry) -> list[date] | None:
    """Return the days covered by a journal entry, or ``None`` if it covers whole tables."""
    return (
        None
        if entry["days"] is None
        else [date.fromisoformat(day) for day in entry["days"]]
    )
