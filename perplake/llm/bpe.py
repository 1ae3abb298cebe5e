"""Byte-level BPE encoding with a tree merge, and decoding.

Long texts are split recursively at the midpoint, regardless of token boundaries, and the leaves are
encoded in separate tasks. Sibling encodings are then merged bottom-up. Because they were encoded
independently, the token ids near the boundary may be wrong: a window around the boundary is
re-encoded and doubled until both of its ends match the original ids.

The result is exact because pre-tokenization depends on only a few characters of context, and
because a BPE encoding is correct whenever every pair of adjacent tokens is.
"""

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    posexplode_outer,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from perplake.functions.columns import ColumnOrName
from perplake.llm.batches import to_list_array, lengths_to_offsets, slice_batches
from perplake.llm.columns import fingerprint
from perplake.llm.tokens import ENCODE_BYTES, SharedTokenizer, WordwiseEncoder

# Token ids that must match at each end of a window. Exceeds the context of any pre-tokenizer rule.
_MIN_MATCHING_TOKENS = 16
_DECODE_ROWS = 256
_IDS_FIELD = StructField("ids", ArrayType(IntegerType()))

# Bytes that a byte-level vocabulary maps to their own code point. The rest map to U+0100 onward.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_texts(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf_chars: int = 16_384,
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its full text, without adding special tokens.

    Null text is treated as empty and produces no tokens. Each input row produces one output row,
    even if its id is null or duplicated. Other columns are ignored.

    Args:
        tokenizer: A byte-level BPE tokenizer without a normalizer.
        leaf_chars: Maximum leaf length. Texts up to this length are encoded without a shuffle.
    """
    tokenizer.derived(_require_byte_level)
    text = coalesce(text_column, lit(""))
    texts = docs.select(col(id_column).alias("id"), text.alias("text"))
    is_long = length("text") > leaf_chars
    leaves = _encode_text_column(
        _split_into_leaves(texts.filter(is_long), leaf_chars), tokenizer
    )
    encoded = _encode_text_column(texts.filter(~is_long), tokenizer).union(
        _merge_leaf_encodings(leaves, tokenizer)
    )
    return encoded.withColumnRenamed("id", id_column)


def decode_ids(ids: ColumnOrName, tokenizer: SharedTokenizer) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    tokenizer.derived(_require_byte_level)

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        token_bytes = pa.array([*tokenizer.derived(_token_bytes), b""], pa.binary())
        unknown_id = len(token_bytes) - 1
        texts = [pa.array([], pa.string())]
        for start in range(0, len(rows), _DECODE_ROWS):
            batch = rows.slice(start, _DECODE_ROWS)
            flat_ids = batch.flatten().fill_null(unknown_id).to_numpy()
            tokens = token_bytes.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
            offsets = lengths_to_offsets(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            )
            joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
            texts.append(
                pa.array(
                    [text.decode(errors="replace") for text in joined], pa.string()
                )
            )
        return pa.concat_arrays(texts)

    return decode(ids)


def merge_encodings(
    left: np.ndarray,
    right: np.ndarray,
    reencode: Callable[[np.ndarray], np.ndarray],
    window_radius: int,
) -> np.ndarray:
    """Merge the token ids of two texts into the encoding of their concatenation.

    Args:
        reencode: Decodes token ids and returns the correct encoding of that text. Raises
            ``UnicodeDecodeError`` if the ids start or end inside a multi-byte character.
        window_radius: Number of ids on each side of the boundary in the initial window.
    """
    n_left = n_right = window_radius
    while True:
        start = max(len(left) - n_left, 0)
        stop = min(n_right, len(right))
        old_ids = np.concatenate([left[start:], right[:stop]])
        try:
            new_ids = reencode(old_ids)
        except UnicodeDecodeError as error:
            n_left, n_right = (
                (n_left + 1, n_right) if error.start == 0 else (n_left, n_right + 1)
            )
            continue
        left_matches = start == 0 or np.array_equal(
            new_ids[:_MIN_MATCHING_TOKENS], old_ids[:_MIN_MATCHING_TOKENS]
        )
        right_matches = stop == len(right) or np.array_equal(
            new_ids[-_MIN_MATCHING_TOKENS:], old_ids[-_MIN_MATCHING_TOKENS:]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], new_ids, right[stop:]])
        n_left = n_left * (1 if left_matches else 2)
        n_right = n_right * (1 if right_matches else 2)


def _split_into_leaves(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Bisect texts into leaves and shuffle them across tasks, counting duplicates in ``copies``."""

    def bisect_text(text: str) -> list[str]:
        middle = len(text) // 2
        return (
            [text]
            if len(text) <= leaf_chars
            else bisect_text(text[:middle]) + bisect_text(text[middle:])
        )

    @arrow_udf("array<string>")
    def split_texts(rows: pa.Array) -> pa.Array:
        return pa.array(
            (bisect_text(text.as_py()) for text in rows), pa.list_(pa.string())
        )

    tree_id = fingerprint("text").alias("tree")
    leaves = texts.select("id", tree_id, split_texts("text").alias("leaves"))
    leaves = leaves.select(
        "id", "tree", posexplode_outer("leaves").alias("leaf", "text")
    )
    return leaves.groupBy(*leaves.columns).agg(count("*").alias("copies"))


def _encode_text_column(df: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            ids = to_list_array(
                *tokenizer.derived(WordwiseEncoder).encode(batch["text"])
            )
            yield batch.drop_columns("text").append_column("ids", ids)

    return df.mapInArrow(encode, StructType([*df.drop("text").schema, _IDS_FIELD]))


def _merge_leaf_encodings(leaves: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Merge each text's encoded leaves bottom-up into a single encoding."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        backend_tokenizer = tokenizer.derived(WordwiseEncoder).tokenizer
        token_bytes = tokenizer.derived(_token_bytes)
        added_tokens = backend_tokenizer.get_added_tokens_decoder().values()
        window_radius = 2 * _MIN_MATCHING_TOKENS + max(
            (len(token.content.encode()) for token in added_tokens), default=0
        )

        def reencode(ids: np.ndarray) -> np.ndarray:
            text = b"".join(token_bytes[token_id] for token_id in ids.tolist()).decode()
            return np.array(
                backend_tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )

        def merge_subtree(nodes: Sequence[np.ndarray]) -> np.ndarray:
            middle = len(nodes) // 2
            if not middle:
                return nodes[0]
            return merge_encodings(
                merge_subtree(nodes[:middle]),
                merge_subtree(nodes[middle:]),
                reencode,
                window_radius,
            )

        # Leaves are sorted in descending order, so leaf 0 is the last row of each text.
        buffer = []
        for batch in batches:
            for row, leaf in enumerate(batch["leaf"].to_pylist()):
                buffer.append(batch["ids"][row].values.to_numpy())
                if leaf == 0:
                    ids, buffer = merge_subtree(buffer[::-1]), []
                    ids_array = to_list_array(ids, lengths_to_offsets([len(ids)]))
                    output_row = (
                        batch.slice(row, 1)
                        .select(["id"])
                        .append_column("ids", ids_array)
                    )
                    for _ in range(batch["copies"][row].as_py()):
                        yield output_row

    sorted_leaves = leaves.repartition("id", "tree").sortWithinPartitions(
        "id", "tree", desc("leaf")
    )
    return sorted_leaves.mapInArrow(merge_partition, leaves.select("id", "ids").schema)


def _require_byte_level(definition: str) -> None:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        raise ValueError("the tokenizer must be byte-level and leave the text as it is")


def _token_bytes(definition: str) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    config = json.loads(definition)
    remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
    byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    bytes_by_id = added_tokens | {
        token_id: text.translate(byte_decoder).encode("latin-1")
        for text, token_id in config["model"]["vocab"].items()
        if token_id not in added_tokens
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
