"""Helpers for processing Arrow text batches as NumPy arrays, in chunks that fit in memory."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from aidlens.session import temporary_settings

_BATCH_SIZE = "2m"


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily reduce the Arrow batch size, since Python and the JVM hold several copies of each batch."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_SIZE}
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices that divide ``texts`` into chunks of about ``chunk_bytes`` bytes without splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (lengths.cumsum() - lengths) // chunk_bytes, return_index=True
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most about ``chunk_bytes`` bytes of ``text``, unless a single text is longer."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], chunk_bytes)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and each text's offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``values`` at ``offsets`` into a binary array without copying the data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``. Empty segments sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums
