"""NumPy and Arrow helpers for vectorized batch processing within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are about 20x the size of the input text, so batches are processed in chunks.
CHUNK_BYTES = 2**19
_ROW_BYTES = 128


class RaggedArray(NamedTuple):
    """Flattened variable-length lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return offsets_to_row_indices(self.offsets)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def list_array(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``CHUNK_BYTES`` each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    boundaries = find_run_offsets(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``column`` each."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch[column]))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group is split. Batches must be non-empty and sorted by ``key``."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that runs in chunks. The first column must be text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0])
        return pa.concat_arrays(
            [kernel(*(col[chunk] for col in columns)) for chunk in chunks]
        )

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()
