"""Helpers for running Python UDFs over text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from beatbook.workspace import ship_library

SLICE_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 64


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and the ``len(values) + 1`` offsets of a binary array, which must have no nulls."""
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64 if is_large else np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. Inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slices(rows: pa.Array | pa.RecordBatch, sizes: pa.Array) -> Iterator:
    """Yield slices of ``rows`` whose ``sizes`` sum to about ``SLICE_BYTES``. Rows are never split."""
    sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows.slice(start, end - start)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the size of Arrow batches sent to Python workers.

    Several copies of each batch are held off-heap, which is costly for text at Spark's default batch size. The
    limit is therefore set to ``SLICE_BYTES`` unless the session already configures a batch size in bytes.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def map_texts(
    spark: SparkSession,
    text: str | Column,
    kernel: Callable[[pa.Array], pa.Array],
    returns: str,
) -> Column:
    """Apply ``kernel`` to a text column as bytes, treating null as empty. No other column is sent to Python."""
    prepare_workers(spark)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, slices(batch, pc.binary_length(batch)))

    # Mark the UDF nondeterministic so that the optimiser cannot copy it into a filter and evaluate it twice.
    return arrow_udf(apply_kernel, returns).asNondeterministic()(to_utf8_bytes(text))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def split_words(
    texts: pa.Array, find_boundaries: Callable[..., np.ndarray]
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split texts before each byte that ``find_boundaries`` marks in their :func:`byte_view`, keeping every byte.

    Returns the distinct words, each occurrence's index into that list, and each text's offset into those indices.
    """
    data, offsets = byte_view(texts)
    is_boundary = np.append(find_boundaries(data, offsets), True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = binary_array(data, word_offsets).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    return (
        distinct_words,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


class WordCache(dict):
    """A cache of ``compute`` results for short words, cleared when it is full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, word):
        value = self._compute(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value
