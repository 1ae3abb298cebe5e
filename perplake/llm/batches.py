"""Utilities for processing Arrow batches inside Spark tasks.

Ragged data is stored as one flat array plus *offsets*: row ``i`` contains the items from
``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def slice_bounds(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges that split a string or binary array into slices of about ``max_bytes``."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy() + 1
    slice_ids = lengths_to_offsets(sizes)[:-1] // max_bytes
    return pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to keep intermediate arrays small regardless of Spark's batch size."""
    for batch in batches:
        for start, stop in slice_bounds(batch[column], max_bytes):
            yield batch[start:stop]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_rows: float = np.inf
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key from key-sorted input, splitting groups larger than ``max_rows``."""
    buffer, buffered_rows, current_key = [], 0, None
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            while start < stop:
                key = key_values[start].tolist()
                if buffer and (key != current_key or buffered_rows == max_rows):
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
                count = min(stop - start, max_rows - buffered_rows)
                buffer.append(batch.slice(start, count))
                buffered_rows = buffered_rows + count
                current_key = key
                start = start + count
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into items and offsets, treating nulls as empty."""
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    return values.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array containing each row's items as raw bytes."""
    buffers = [None, pa.py_buffer(offsets * items.itemsize), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts; ``codes`` are indices into ``distinct``."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[self.codes]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words, treating nulls as empty."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(parts.flatten(), "")
    row_indices = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    words = parts.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    return EncodedWords(words.indices.to_numpy(), offsets, words.dictionary)


def rolling_hashes(items: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` items, by start position."""
    hashes = np.zeros(max(len(items) - window_size + 1, 0), np.uint64)
    for shift in range(window_size):
        hashes += items[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIERS[shift % 2]
        hashes ^= hashes >> 31
    return hashes
