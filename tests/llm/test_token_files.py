import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perplake.llm.queries import WORD_TOKENIZER, token_file_round_trip
from perplake.llm.simple8b import BLOCK_IDS, decode_blocks, encode_blocks
from perplake.llm.token_files import (
    TokenFile,
    read_token_files,
    write_corpus,
    write_token_files,
)
from perplake.llm.tokens import SharedTokenizer, read_tokenizer
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    load_sample_texts,
)


def encode_with_eos(texts):
    return [
        np.array([*ids, 1], "<u4").tobytes()
        for ids in reference_token_ids(WORD_TOKENIZER, texts)
    ]


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700))), st.integers(1, 40))
def test_ids_of_any_bit_width_round_trip(segments, inline_bits):
    rng = np.random.default_rng(0)
    parts = [rng.integers(1 << bits, size=count) for bits, count in segments]
    ids = np.concatenate([*parts, [2**32 - 1]]).astype(np.uint32)
    blocks = encode_blocks(ids, inline_bits)
    assert np.array_equal(decode_blocks(blocks.words, blocks.escapes), ids)


def test_encoder_uses_densest_packing_and_escapes_outliers():
    blocks = encode_blocks(
        np.array([0] * 30 + [2**31] + [0] * 29 + [2000] * 5 + [7], np.uint32)
    )
    assert (blocks.words >> 60).tolist() == [2, 11, 15]
    assert blocks.escapes.tolist() == [2**31]


def test_sample_round_trips_in_doc_id_order(spark, sample_dir):
    texts = dict(sorted(load_sample_texts(sample_dir).items()))
    encoded = encode_with_eos(texts.values())
    lengths = [len(ids) // 4 for ids in encoded]
    offsets = itertools.accumulate(lengths[:-1], initial=0)
    expected = list(zip(texts, offsets, lengths, map(zlib.crc32, encoded), strict=True))
    assert_same_rows(
        collect_sorted_rows(token_file_round_trip(spark, sample_dir)), expected
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_corpus_round_trip_preserves_all_rows(spark, tmp_path, rows):
    path = f"{tmp_path}/tokens"
    tokenizer = SharedTokenizer(spark, read_tokenizer(WORD_TOKENIZER))
    write_corpus(documents(spark, rows), path, tokenizer, end_id=1)
    actual = read_token_files(spark, path).orderBy("start").collect()
    expected = zip(
        [doc_id for doc_id, _ in rows],
        encode_with_eos([text for _, text in rows]),
        strict=True,
    )
    assert_same_rows([(row.doc_id, row.ids) for row in actual], list(expected))
    doc_ids = [-1 if row.doc_id is None else row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids)
    with pytest.raises(FileExistsError):
        write_corpus(documents(spark, rows), path, tokenizer, end_id=1)


def test_supports_random_access_and_ignores_unlisted_files(spark, tmp_path):
    ids = (2 ** np.random.default_rng(0).uniform(0, 32, 5 * BLOCK_IDS)).astype("<u4")
    rows = [
        (doc_id, part.tobytes())
        for doc_id, part in enumerate(np.split(ids, [3000, 3000]))
    ]
    write_token_files(
        make_df(spark, "doc_id long, ids binary", rows), f"{tmp_path}/tokens"
    )
    first_path = min(tmp_path.glob("tokens/*.s8b"))
    token_file = TokenFile(pa.memory_map(str(first_path)))
    for start, stop in [
        (0, 0),
        (5, 9),
        (1000, 2100),
        (BLOCK_IDS, 2 * BLOCK_IDS),
        (2999, 3000),
    ]:
        assert np.array_equal(token_file.ids(start, stop), ids[start:stop])

    # Simulate a truncated file left behind by a lost executor.
    orphan_path = first_path.with_name("tokens-000000-lost.s8b")
    orphan_path.write_bytes(first_path.read_bytes()[:-9])
    result = read_token_files(spark, f"{tmp_path}/tokens").select(
        "doc_id", "ids", "start"
    )
    assert collect_sorted_rows(result) == [
        (*rows[0], 0),
        (*rows[1], 3000),
        (*rows[2], 3000),
    ]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.memory_map(str(orphan_path)))
