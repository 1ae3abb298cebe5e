"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many codes are packed into the other sixty. An id is encoded
as ``id + 1``. Code 0 is an escape: the id was too wide and is stored in a separate list, so that
one outlier does not reduce the packing density of its word. Words never span blocks, so decoding
can start at any block. Encoding and decoding are vectorized over all words with the same selector.
"""

from typing import NamedTuple

import numpy as np

BLOCK_IDS = 1024

# Codes per word and bits per code, indexed by selector.
_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_PAYLOAD_BITS = 60


class EncodedBlocks(NamedTuple):
    """Encoded ids, with the number of words and escapes in each block."""

    words: np.ndarray
    escapes: np.ndarray
    word_counts: np.ndarray
    escape_counts: np.ndarray


def encode_blocks(ids: np.ndarray, inline_bits: int = 20) -> EncodedBlocks:
    """Encode unsigned 32-bit ids, escaping those whose code needs more than ``inline_bits``."""
    codes = ids.astype(np.uint64) + 1
    escape_indices = np.flatnonzero(codes >> inline_bits)
    codes[escape_indices] = 0
    num_blocks = -(-len(ids) // BLOCK_IDS)
    selectors = _densest_selectors(codes, num_blocks)
    starts = _word_starts(selectors)
    selectors = selectors[starts]

    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        code_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(_COUNTS[selector]):
            packed |= codes[code_offsets + slot] << (slot * _WIDTHS[selector])
        words[word_indices] = packed
    counts = (
        np.bincount(indices // BLOCK_IDS, minlength=num_blocks)
        for indices in (starts, escape_indices)
    )
    return EncodedBlocks(words, ids[escape_indices], *counts)


def decode_blocks(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids of any number of consecutive blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = np.take(_COUNTS, selectors)
    starts = np.cumsum(counts) - counts
    codes = np.empty(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        code_offsets = starts[word_indices]
        packed = words[word_indices]
        width = _WIDTHS[selector]
        for slot in range(_COUNTS[selector]):
            codes[code_offsets + slot] = (packed >> (slot * width)) & ((1 << width) - 1)
    ids = (codes - 1).astype(np.uint32)
    ids[codes == 0] = escapes
    return ids


def _densest_selectors(codes: np.ndarray, num_blocks: int) -> np.ndarray:
    """For each start position, return the selector that packs the most codes within the block."""
    # Positions past the end of a block are padded with a width that no selector can fit.
    bit_widths = np.full(num_blocks * BLOCK_IDS, 255, np.uint8)
    bit_widths[: len(codes)] = np.frexp(codes)[1]
    max_widths = np.pad(
        bit_widths.reshape(num_blocks, BLOCK_IDS),
        ((0, 0), (0, _COUNTS[0])),
        constant_values=255,
    )

    selectors = np.full((num_blocks, BLOCK_IDS), len(_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(_COUNTS) - 1)):
        extra_codes = _COUNTS[selector] - _COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_codes], max_widths[:, extra_codes:]
        )
        selectors -= max_widths[:, :BLOCK_IDS] <= _WIDTHS[selector]
    return selectors.ravel()[: len(codes)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first code, advancing through all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    counts = np.array(_COUNTS)
    cursors = np.arange(0, len(selectors), BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + counts[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS > 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_start)
