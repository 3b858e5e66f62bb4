"""Vectorized operations on text batches as flat arrays, avoiding per-word Python loops in tasks."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Terminates each text in a concatenated batch. This byte never occurs in valid UTF-8.
TEXT_TERMINATOR = b"\xff"
SPACE = ord(" ")
_SLICE_BYTES = 1 << 20
# Per-text overhead in bytes, which also bounds the size of a slice of very short texts.
_TEXT_OVERHEAD = 256


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Slice a batch at text boundaries to keep intermediate arrays small for any batch size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _TEXT_OVERHEAD
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // _SLICE_BYTES, prepend=-1)
    )
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end]


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by ``TEXT_TERMINATOR``, and their offsets."""
    parts = texts.to_numpy(zero_copy_only=False)
    return TEXT_TERMINATOR.join([*parts, b""]), sizes_to_offsets(
        pc.binary_length(texts).to_numpy() + 1
    )


def cut(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets as a binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), max(len(offsets) - 1, 0), buffers)


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, with A-Z lowercased, and each text's offset into it.

    Words are delimited by ``separators``, which must be ASCII and include the space.
    """
    delimiters = separators + TEXT_TERMINATOR
    table = bytes.maketrans(
        delimiters + string.ascii_uppercase.encode(),
        b" " * len(delimiters) + string.ascii_lowercase.encode(),
    )
    data, offsets = concat_texts(texts)
    data = data.translate(table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    words = cut(data, boundaries).take(np.arange(0, len(boundaries), 2))
    return words, np.searchsorted(boundaries, offsets) // 2


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts, sizes and step into one array."""
    offsets = sizes_to_offsets(sizes) * step
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(0, offsets[-1], step)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array from ``values``, with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
