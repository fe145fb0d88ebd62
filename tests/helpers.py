"""Helpers for building test tables, inspecting query plans and injecting job failures."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from heliofleet import Fleet
from heliofleet.scaling import limits
from heliofleet.tables import GENERATION, INVERTERS, WEATHER, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
CLUSTER_SCALE_CONF = {
    limits.BROADCAST_BYTES: "-1",
    limits.GROUP_ROWS: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.files.maxPartitionBytes": "16k",
}


def make_time(time_of_day: str, day: int = 1) -> datetime:
    """Build a timestamp on the given day of May 2024."""
    return datetime.fromisoformat(f"2024-05-01 {time_of_day}") + timedelta(days=day - 1)


def make_arrow_table(schema: Table | str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls."""
    types = (schema if isinstance(schema, Table) else Table("", schema)).types
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in types.items()]
    )
    return pa.Table.from_pylist([dict(zip(types, row)) for row in rows], arrow_schema)


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        schema.schema if isinstance(schema, Table) else schema,
    )


def write_tables(
    output_dir: Path, rows_by_table: dict[Table, Iterable[Sequence]]
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table, rows),
            output_dir / f"{table.name}.parquet",
            row_group_size=2000,
        )
    return str(output_dir)


def make_fleet(spark: SparkSession, readings: Iterable[tuple]) -> Fleet:
    """Build a fleet from (plant, inverter, time, irradiation, AC power) rows, with panels at their rated 25 °C."""
    readings = list(readings)
    return Fleet(
        make_df(
            spark,
            GENERATION,
            [(time, inverter, None, power) for _, inverter, time, _, power in readings],
        ),
        make_df(
            spark, INVERTERS, {(inverter, plant) for plant, inverter, *_ in readings}
        ),
        make_df(
            spark,
            WEATHER,
            {
                (time, plant, 20, 25, irradiation)
                for plant, _, time, irradiation, _ in readings
            },
        ),
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_plan_text(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().simpleString().strip()


def find_table_scans(df: DataFrame, table: Table) -> list[str]:
    """Return the physical plan's FileScan lines for the table."""
    return [
        line
        for line in get_plan_text(df).splitlines()
        if "FileScan" in line and f"/{table.name}.parquet" in line
    ]


def get_downstream_shuffle_keys(df: DataFrame, table: Table) -> list[list[str]]:
    """Return the keys of each shuffle downstream of the table's only scan, in execution order."""
    return [
        re.findall(r"(\w+)#", op)
        for op in get_downstream_operators(df, table)
        if op.startswith("Exchange")
    ]


def get_downstream_operators(df: DataFrame, table: Table) -> list[str]:
    """Return the plan operators downstream of the table's only scan, in execution order."""
    (scan,), lines, operators = (
        find_table_scans(df, table),
        get_plan_text(df).splitlines(),
        [],
    )
    depth = re.search("[A-Z]", scan).start()
    for line in reversed(lines[1 : lines.index(scan)]):
        if (indent := re.search("[A-Z]", line).start()) < depth:
            depth = indent
            operators.append(line[indent:])
    return operators


def assert_size_estimate_is_bounded(df: DataFrame) -> None:
    """Assert that Spark's size estimate has not compounded across iterations, which stalls planning on long inputs."""
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**200


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopped_at(
    owner: Any, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject a failure before any call to ``owner.name`` that matches ``when``, and assert that the block raises it."""
    original = getattr(owner, name)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if when(*args):
            raise InterruptedError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
