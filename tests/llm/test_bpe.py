import json
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perplake.llm.batches import to_list_array
from perplake.llm.bpe import decode_ids, encode_texts
from perplake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from perplake.llm.tokens import (
    SharedTokenizer,
    WordwiseEncoder,
    load_tokenizer,
    read_tokenizer,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    load_sample_texts,
)

FRAGMENTS = [*"ab' \n\t!1é\u00a0\u0301日🙂", "  ", "'ll", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer(spark, read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoder(request):
    return WordwiseEncoder(read_tokenizer(request.param))


def assert_matches_reference_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        to_list_array(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()
        == expected
    )


@settings(max_examples=200)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_matches_reference_tokenizer(encoder, [*texts, *EDGE_CASE_TEXTS])


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        WordwiseEncoder(json.dumps(config)), ["a\nb c", *EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize("leaf_chars", [1, 7, 300])
def test_chunked_encoding_matches_full_text_encoding(spark, tokenizer, leaf_chars):
    random_texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=600)) for seed in range(8)
    ]
    long_runs = [
        "a" * 3001,
        "ab" * 999 + "a",
        "=" * 9001,
        " " * 999 + "x",
        "🙂" * 333,
        "'s" * 500,
    ]
    texts = [*random_texts, *long_runs, *EDGE_CASE_TEXTS]
    docs = documents(spark, list(enumerate(texts)))
    result = encode_texts(docs, tokenizer, leaf_chars=leaf_chars)
    assert_same_rows(
        collect_sorted_rows(result),
        list(enumerate(reference_token_ids(BYTE_TOKENIZER, texts))),
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [
        *make_edge_case_rows(),
        (99, "long " * 5000),
        (99, "long " * 5000),
        (None, "word " * 5000),
    ]
    encoded = encode_texts(documents(spark, rows), tokenizer)
    decoded = collect_sorted_rows(
        encoded.select("doc_id", decode_ids("ids", tokenizer))
    )
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])
    assert encode_texts(documents(spark, []), tokenizer).collect() == []


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer):
    token_ids = [
        random.Random(seed).choices([*range(300), 50256, 60000], k=40)
        for seed in range(200)
    ]
    df = make_df(
        spark,
        "n long, ids array<int>",
        [*enumerate(token_ids), (-1, None), (-2, [None, -5])],
    )
    texts = tokenizer.derived(load_tokenizer).decode_batch(
        token_ids, skip_special_tokens=False
    )
    decoded = collect_sorted_rows(df.select("n", decode_ids("ids", tokenizer)))
    assert_same_rows(decoded, [*enumerate(texts), (-1, ""), (-2, "")])


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(
            documents(spark, []), SharedTokenizer(spark, read_tokenizer(WORD_TOKENIZER))
        )


def test_sample_digests_match_reference(spark, sample_dir):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    texts = load_sample_texts(sample_dir)
    encoded = zip(
        texts.items(), reference_token_ids(BYTE_TOKENIZER, texts.values()), strict=True
    )
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in encoded
    ]
    assert_same_rows(collect_sorted_rows(bpe_round_trip(spark, sample_dir)), expected)
