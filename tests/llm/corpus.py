"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = "a b ids key node n_rows family digest whole tile side weight lowest count kept _shard _block odd.name".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    rows = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column for each of ``names`` and ``INTERNAL_COLUMN_NAMES`` to test for name collisions."""
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in dict.fromkeys([*names, *INTERNAL_COLUMN_NAMES])
        ),
    )


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def mutate_words(rng: random.Random, words: list[str], n_changes: int) -> str:
    mutated = list(words)
    for index in rng.sample(range(len(words)), n_changes):
        mutated[index] = generate_words(rng, 1)[0]
    return " ".join(mutated)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, using breadth-first search."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        frontier = {start} - component_ids.keys()
        while frontier:
            component_ids |= dict.fromkeys(frontier, start)
            frontier = {
                neighbour
                for node in frontier
                for neighbour in neighbours[node]
                if neighbour not in component_ids
            }
    return component_ids
