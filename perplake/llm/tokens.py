"""Tokenize text into token ids with the ``tokenizers`` library.

Ids are passed between operators in *packed* form: a single binary value of little-endian unsigned
32-bit integers, which Spark copies as one buffer.
"""

import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from perplake.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    slice_batches,
)

PACKED_ID_DTYPE = np.dtype("<u4")
ENCODE_BYTES = 4 << 20

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_MAX_CACHE_BYTES = 64 << 20
_PROBE_TEXT = (
    "It's 12 o'clock,  isn't it? \n\nYes:\tthe naïve of the 3.5 !\r\n last\nline "
)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded to fit its task's one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column of packed ids into flat ids and row offsets. Nulls yield no ids."""
    data, offsets = flatten_bytes(packed)
    return data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize


class SharedTokenizer:
    """A broadcast tokenizer definition, so executors do not need a copy of its file.

    Python workers retain the broadcast across tasks, along with any objects built from it.
    """

    def __init__(self, spark: SparkSession, definition: str):
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def derived[Built](self, factory: Callable[[str], Built]) -> Built:
        """Return the result of calling ``factory`` on the definition, cached per process."""
        state = self._state.value
        if factory.__name__ not in state:
            state[factory.__name__] = factory(state["definition"])
        return state[factory.__name__]


class WordwiseEncoder:
    """An encoder that caches ids per distinct word while matching whole-text tokenization.

    Common BPE pre-tokenizers always split where whitespace follows non-whitespace and where
    punctuation follows a letter, so a text's ids are the concatenated ids of the segments between
    those boundaries. Falls back to encoding whole texts if a probe text shows different behavior.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._edges = _word_boundary_table(self.tokenizer)
        expected_ids = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            self._edges[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and row offsets of ``texts``. Nulls yield no ids."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._edges.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since words seen first tend to be more frequent.
            retained = slice(len(self._words) // 2)
            self._words, self._ids = self._words[retained], self._ids[retained]
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        ids = [self._ids]
        for start in range(0, len(cache_misses), 4096):
            texts = (
                cache_misses.slice(start, 4096)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
            )
            encodings = self.tokenizer.encode_batch_fast(
                texts.tolist(), add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, cache_misses]
        ), pa.concat_arrays(ids)
        return self._ids.take(cache_indices)


def make_tokenize_transform(tokenizer: SharedTokenizer, end_id: int) -> BatchTransform:
    """Return a batch transform that replaces ``text`` with packed ``ids`` ending in ``end_id``.

    Null text is treated as empty. Operators run the transform in their own Python workers, which
    avoids a JVM round trip for the ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            ids, offsets = tokenizer.derived(WordwiseEncoder).encode(batch["text"])
            terminated_ids = np.insert(ids.astype(PACKED_ID_DTYPE), offsets[1:], end_id)
            packed = to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
            yield batch.drop_columns("text").append_column("ids", packed)

    return encode


def _word_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of whether there is a word boundary between each pair of bytes."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(b" \n")] = True
    is_boundary[
        [space.encode()[-1] for space in filter(str.isspace, map(chr, range(1 << 16)))]
    ] = False
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        is_boundary[token_bytes[:-1], token_bytes[1:]] = False
        is_boundary &= not (token.rstrip or token.single_word)
    return is_boundary
