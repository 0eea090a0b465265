"""Helpers for running NumPy code over Arrow batches in small slices to bound worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so slices of very short texts also stay small.
_ROW_OVERHEAD_BYTES = 256


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row ranges of about ``SLICE_BYTES`` each. A text is never split, regardless of its length."""
    for start, stop in pairwise(
        find_run_boundaries(np.cumsum(_estimate_row_bytes(texts)) // SLICE_BYTES)
    ):
        yield slice(start, stop)


def sanitize_text(text: Column) -> Column:
    """Prepare text for the operators by replacing null with '' and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def map_texts(
    func: Callable[..., pa.Array], result_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``sanitize_text(text)`` and ``extra_cols``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                yield func(*(values[row_slice] for values in columns))

    # The UDF is deterministic; the flag only stops Catalyst from re-evaluating it for every filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key_col: str, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``payload_col`` size without splitting a group. The input must be sorted by ``key_col``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in iter_slices(batch[payload_col]):
            chunk = batch[row_slice]
            last_group_start = find_run_boundaries(chunk[key_col].to_numpy())[-2]
            if (
                last_group_start
                or pending
                and pending[-1][key_col][0] != chunk[key_col][0]
            ):
                yield pa.concat_batches([*pending, chunk[:last_group_start]])
                pending = []
            pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_shards(
    batches: Iterable[pa.RecordBatch], payload_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer consecutive rows and yield a shard once ``payload_col`` reaches ``max_bytes``. Rows are never split."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(_estimate_row_bytes(batch[payload_col]))
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns, followed by the row count."""
    is_start = np.ones(len(columns[0]) + 1, bool)
    is_start[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_non_empty = offsets[:-1] < offsets[1:]
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=sums.dtype
    )
    return sums


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
