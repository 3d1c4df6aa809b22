"""Task-local helpers for ragged arrays, stored as a flat array of values plus the start offset of each list."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text per batch. The derived arrays are tens of times larger and should still fit in the CPU cache.
BATCH_BYTES = 1 << 18


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each list to a single binary value without copying its bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Every offset must fall on a character boundary."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about `batch_bytes` of text. Texts are never split, so a long one can exceed the target size."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(starts // batch_bytes).tolist())
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `batch_bytes` in its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], batch_bytes)
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive rows with the same value in the `key` column, across batch boundaries."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            yield from (
                (keys[start], batch[start:stop])
                for start, stop in pairwise(run_offsets(keys).tolist())
            )

    return (
        [run for _, run in group] for _, group in groupby(iter_runs(), itemgetter(0))
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, passing it about `batch_bytes` of text per call."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice])
            for row_slice in iter_batch_slices(texts, batch_bytes)
        ]
        # Release unused memory, because Spark reuses the Python worker for later stages.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, return_type)(text)
