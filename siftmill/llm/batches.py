"""Helpers for processing Arrow batches with NumPy on executors, using bounded memory.

Ragged arrays are stored as flat values and offsets: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siftmill.workers import Batches, map_batches

SLICE_BYTES = 2**21
_SUM_CHUNK_SIZE = 2**12


def map_groups(
    df: DataFrame, by: str, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of the integer key ``by``. The caller must bound group size."""

    def apply_to_groups(batches: Batches) -> Batches:
        chunks = (chunk for batch in batches for chunk in _split_by_key(batch, by))
        for _, group in groupby(chunks, key=lambda chunk: chunk[by][0]):
            yield func(pa.Table.from_batches(group))

    return map_batches(
        df.repartition(by).sortWithinPartitions(by), apply_to_groups, schema
    )


def _split_by_key(batch: pa.RecordBatch, by: str) -> list[pa.RecordBatch]:
    split_indices = np.flatnonzero(np.diff(batch[by].to_numpy())) + 1
    return [
        batch[start:end] for start, end in pairwise([0, *split_indices, len(batch)])
    ]


def sum_over_partitions(
    df: DataFrame, aggregate_partition: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` vectors that ``aggregate_partition`` returns for each partition.

    The vectors are summed in chunks on the executors, so only the total is collected.
    """

    def emit_partial_chunks(batches: Batches) -> Batches:
        values = aggregate_partition(batches).astype(np.float64).ravel()
        offsets = np.append(np.arange(0, size, _SUM_CHUNK_SIZE), size)
        yield pa.record_batch(
            {"start": offsets[:-1], "values": to_list_array(values, offsets)}
        )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += (
                flatten_lists(batch["values"])[0].reshape(len(batch), -1).sum(axis=0)
            )
        yield pa.record_batch({"start": batch["start"][:1], "values": [total]})

    schema = "start BIGINT, values ARRAY<DOUBLE>"
    totals = (
        map_batches(df, emit_partial_chunks, schema)
        .groupBy("start")
        .applyInArrow(sum_chunks, schema)
        .toArrow()
    )
    return (
        flatten_lists(totals.sort_by("start")["values"])[0]
        if len(totals)
        else np.zeros(size)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_size: int = SLICE_BYTES,
    max_rows: int = 2**16,
) -> Batches:
    """Yield slices of at most ``max_rows`` rows and ``max_size`` bytes or elements of ``column``.

    A row larger than ``max_size`` is yielded intact as its own slice.
    """
    for batch in batches:
        is_list = pa.types.is_list(batch[column].type)
        sizes = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_size, "right") - 1 - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list column, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary column, treating nulls as empty."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and row offsets without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
