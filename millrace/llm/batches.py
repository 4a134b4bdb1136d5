"""Helpers for applying vectorized functions to a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.columns import sanitize_utf8

# Vectorized code uses tens of bytes of memory per byte of text, so Spark batches are chunked.
CHUNK_SIZE = 1024 * 1024

BatchFunction = Callable[[pa.Array], Sequence[pa.Array]]


def apply_to_text(func: BatchFunction, schema: str) -> Column:
    """Apply ``func`` to the sanitized ``text`` column and return a struct column."""
    return apply_to_column(sanitize_utf8(), func, schema)


def apply_to_column(column: Column, func: BatchFunction, schema: str) -> Column:
    """Apply ``func`` to a column chunk by chunk and combine its output arrays into a struct."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in parts(batch):
                results = [r.cast(f.type) for r, f in zip(func(batch[chunk]), fields)]
                yield pa.StructArray.from_arrays(results, fields=fields)
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, struct_type)(column)


def parts(values: pa.Array) -> Iterator[slice]:
    """Return slices that split a string, binary or list array into size-bounded chunks."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return chunk_by_size(length_fn(values).fill_null(0).to_numpy())


def chunk_by_size(sizes: np.ndarray, max_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and row offsets without copying the values."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
