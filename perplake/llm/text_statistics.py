"""Exact word, symbol and repetition counts, computed one batch of texts at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from perplake.llm.batches import (
    EncodedWords,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3


def text_statistics(texts: pa.Array, words: EncodedWords) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` of each text. All are 0 for a null text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by trigrams that occur more
    than once in the text, including the first occurrence.
    """
    data, offsets = flatten_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))[data]
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    counts = (
        np.diff(words.offsets),
        np.diff(lengths_to_offsets(word_lengths)[words.offsets]),
        np.diff(np.flatnonzero(is_symbol).searchsorted(offsets)),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    )
    return dict(zip(STATISTICS, counts, strict=True))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts[row] = len(lines) - len(set(lines))
    return counts


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    row_indices = offsets_to_row_indices(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(row_indices)) + _REPEAT_NGRAM_SIZE
        <= words.offsets[1:][row_indices]
    )
    # Build per-text n-gram ids one word at a time, pruning n-grams once their prefix is unique.
    ngram_ids = row_indices[starts]
    for shift in range(_REPEAT_NGRAM_SIZE):
        prefix_keys = pa.array(
            ngram_ids * len(words.distinct) + words.codes[starts + shift]
        )
        ngram_ids = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(row_indices), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return np.bincount(row_indices[is_covered], minlength=len(words.offsets) - 1)
