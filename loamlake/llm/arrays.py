"""Views of Arrow batches as flat numpy arrays, for the work inside tasks.

A ragged array is one flat array of values with `offsets`: row `i` holds the values from `offsets[i]` up to
`offsets[i + 1]`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of rows with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of rows with the given sizes, its row and its place in that row."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - sizes_to_offsets(sizes)[rows]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row, in double precision. An empty row has the sum 0."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1], dtype=np.float64)
    return np.where(np.diff(offsets) > 0, sums, 0.0)


def ragged_to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column."""
    return ragged_to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def ragged_to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Ragged bytes as an Arrow column, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column without nulls as ragged bytes, without copying them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut a column into runs of whole rows of at most `max_bytes`. A longer row is a run of its own."""
    offsets = to_ragged_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a bounded amount of text, which bounds the memory that working on one takes."""
    return (
        batch[span]
        for batch in batches
        for span in slice_by_bytes(batch[column], max_bytes)
    )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of each text, with A to Z in lower case, as a ragged array."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), sizes_to_offsets(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )
