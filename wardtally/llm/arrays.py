"""Helpers for converting between Arrow and NumPy within tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Vectorised code needs many bytes of working memory per byte of text; this size fits in cache.
SLICE_BYTES = 1 << 19


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most ``max_bytes`` plus its first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1) // max_bytes
    )
    for start, end in pairwise([*find_run_starts(slice_ids), len(texts)]):
        yield texts[start:end].fill_null("")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to slices of whole texts, treating null as empty."""

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_slices(texts, max_bytes)]
        )

    return apply_to_slices


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at ``offsets`` into an Arrow binary array, without copying the bytes."""
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_strings(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of ``strings``, which must not contain nulls."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of numeric lists, which must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
