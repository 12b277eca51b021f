"""NumPy helpers for vectorized processing of Arrow batches inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows, for memory-intensive processing."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def apply_in_chunks(
    func: Callable[..., pa.Array],
    columns: Sequence[pa.Array],
    sizes: np.ndarray,
    max_size: int,
) -> pa.Array:
    """Apply `func` to chunks of consecutive rows and concatenate the results.

    The row `sizes` in a chunk sum to at most `max_size`, so memory use depends on that limit rather
    than on the batch size. A row that exceeds the limit gets its own chunk.
    """
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    results, start = [], 0
    while start < len(sizes):
        end = max(
            np.searchsorted(offsets, offsets[start] + max_size, side="right") - 1,
            start + 1,
        )
        results.append(func(*(column[start:end] for column in columns)))
        start = end
    return pa.concat_arrays(results) if results else func(*columns)


def strings(values: pa.Array) -> list[str | None]:
    """Convert an Arrow string array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def code_points(texts: pa.Array) -> pa.Array:
    """Split non-null texts into a flat array with one string per code point."""
    data = np.frombuffer("".join(strings(texts)).encode(), dtype="uint8")
    is_continuation_byte = data >> 6 == 0b10
    offsets = np.append(np.flatnonzero(~is_continuation_byte), len(data)).astype(
        "int32"
    )
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the final end offset."""
    return np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened item."""
    return np.repeat(np.arange(len(lists)), np.diff(list_offsets(lists)))


def struct_fields(lists: pa.Array, *field_names: str) -> list[np.ndarray]:
    """Flatten lists of structs and return the given numeric fields as NumPy arrays."""
    items = lists.flatten()
    return [np.asarray(items.field(name)) for name in field_names]


def struct_lists_to_tuples(lists: pa.Array) -> list[list[tuple]]:
    """Convert lists of numeric structs to lists of tuples, several times faster than Arrow does."""
    fields = struct_fields(lists, *(field.name for field in lists.type.value_type))
    items = list(zip(*(field.tolist() for field in fields), strict=True))
    return [items[start:end] for start, end in pairwise(list_offsets(lists))]
