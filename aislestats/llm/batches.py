"""NumPy and Arrow helpers for vectorized processing of text batches.

The texts in a batch are concatenated into one array. ``bounds`` holds the start offset of each
text, followed by the end offset of the last. Words, tokens and spans use the same layout.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays use tens of bytes per input byte, so tasks process each batch in slices.
SLICE_BYTES = 2 << 20

# 2^64 divided by the golden ratio: an odd multiplier that mixes the bits of a hash well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Spans(NamedTuple):
    """Sorted half-open ranges of an array. Text ``i`` has spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TokenizedTexts(NamedTuple):
    """Word offsets and IDs for a batch of texts. ``ids`` index the ``spellings`` vocabulary."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    spellings: pa.Array


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. A longer text gets its own slice."""
    bounds = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and bounds of string or binary values. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array, split into values at ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary value, deterministic across tasks."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)), np.uint64
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(labels: np.ndarray, bounds: np.ndarray) -> Spans:
    """Find the maximal runs of equal non-zero labels within each text."""
    is_boundary = np.append(is_run_start(labels), True)
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(labels[run_bounds[:-1]])
    starts = run_bounds[nonzero_runs]
    return Spans(starts, run_bounds[nonzero_runs + 1], np.searchsorted(starts, bounds))


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(
    data: np.ndarray, bounds: np.ndarray, char_classes: np.ndarray
) -> TokenizedTexts:
    """Tokenize bytes or code points into words, each a run of one non-zero character class."""
    spans = find_runs(char_classes, bounds)
    words = to_binary_array(
        data.compress(char_classes), sizes_to_bounds(spans.ends - spans.starts)
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(*spans, encoded.indices.to_numpy(), encoded.dictionary)


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list of ``values`` per group."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def flatten_span_offsets(
    spans: pa.ListArray, field: str, bounds: np.ndarray
) -> np.ndarray:
    """Flatten one offset field of each text's spans into batch-relative offsets."""
    span_counts = spans.value_lengths().fill_null(0).to_numpy()
    return spans.flatten().field(field).to_numpy() + np.repeat(bounds[:-1], span_counts)
