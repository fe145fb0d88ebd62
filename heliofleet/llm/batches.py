"""Utilities for applying NumPy and Arrow functions to a text column in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

CHUNK_BYTES = 2**20
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, which takes hundreds of MB per task at Spark's default batch size.
    """
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, "8m")


def sanitize_text(column: str | Column) -> Column:
    """Convert the column to valid UTF-8 and replace nulls with empty strings."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    column: str | Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives chunks of non-null strings and must return one value per string."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_text_chunks(texts, chunk_bytes)
            ]
        )
        _release_memory()
        return results

    return arrow_udf(apply, return_type)(sanitize_text(column))


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks by applying :func:`iter_text_chunks` to ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_text_chunks(batch[column], chunk_bytes)
        )
        _release_memory()


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of ``struct`` to ``df`` as columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct[name] for name in names})


def to_struct_array(**fields: Any) -> pa.StructArray:
    """Build a struct array from equal-length ``fields``."""
    return pa.record_batch(fields).to_struct_array()


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices with at most ``chunk_bytes`` of text. A longer text gets its own slice and is never split."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``, always including at least one item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are measured in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of ``matrix`` as a binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the output of :func:`matrix_to_binary`. Requires at least one row."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return get_bytes_and_offsets(values)[0].view(dtype).reshape(len(values), -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size along with its class definition, which standard pickling would omit."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def _release_memory() -> None:
    """Release unused Arrow and NumPy memory, so that workers reused across tasks do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
