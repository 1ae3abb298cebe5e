import zlib
from collections import defaultdict

import numpy as np
import pytest

from perplake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_examples,
    pack_pieces,
    place_by_dot_product,
)
from perplake.llm.queries import BYTE_TOKENIZER, packed_documents, build_packing_plan
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    load_sample_texts,
)


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def group_by_sequence(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return sequences


def assert_valid_packing(pieces, rows):
    encoded = [
        [*ids, 0]
        for ids in reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    ]
    expected = [
        (
            doc_id,
            start,
            len(chunk := ids[start : start + 1024]),
            zlib.crc32(serialize_token_ids(chunk)),
            len(ids),
        )
        for (doc_id, _), ids in zip(rows, encoded, strict=True)
        for start in range(0, len(ids), 1024)
    ]
    assert_same_rows([tuple(piece[:5]) for piece in pieces], expected)
    assert all(
        seq[-1].offset + seq[-1].length <= 1024
        for seq in group_by_sequence(pieces).values()
    )


def test_sample_packs_with_under_one_percent_padding(spark, sample_dir):
    pieces = packed_documents(spark, sample_dir).collect()
    assert_valid_packing(pieces, list(load_sample_texts(sample_dir).items()))
    assert sum(piece.length for piece in pieces) > 0.99 * 1024 * len(
        group_by_sequence(pieces)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_valid_packing(
        build_packing_plan(documents(spark, make_edge_case_rows())).collect(),
        make_edge_case_rows(),
    )
    assert build_packing_plan(documents(spark, [])).collect() == []


def test_complementary_items_share_a_bin():
    loss_heavy, prompt_heavy = [5, 1, 5], [5, 1, 1]
    demands = np.array([prompt_heavy, prompt_heavy, loss_heavy, loss_heavy]).T
    bins, offsets = place_by_dot_product(demands, np.array([10, 4, 6]))
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [5, 5, 0, 0])
    with pytest.raises(ValueError, match="exceeds"):
        place_by_dot_product(demands, np.array([10, 4, 4]))


def test_instruction_packing_respects_limits_and_preserves_tokens(spark):
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=24)
    rng = np.random.default_rng(0)
    examples = {
        doc_id: (
            rng.integers(1, 9999, prompt_len + answer_len),
            bytes(prompt_len) + b"\1" * answer_len,
        )
        for doc_id, (prompt_len, answer_len) in enumerate(
            (rng.geometric(0.06, (600, 2)) - 1).tolist()
        )
    }
    rows = [
        (doc_id, serialize_token_ids(ids), mask)
        for doc_id, (ids, mask) in examples.items()
    ]
    df = make_df(
        spark, "doc_id long, ids binary, answer binary", [*rows, (-1, None, None)]
    )
    packed = pack_pieces(
        split_examples(df, limits, mask_column="answer"), limits, pool_size=200
    )
    sequences = group_by_sequence(packed.collect())
    assert packed.groupBy().sum("length").first()[0] == sum(
        len(mask) for _, _, mask in rows
    )

    for sequence in assemble_sequences(packed, limits, pad_id=0).collect():
        pieces = sequences[sequence.sequence_id]
        spans = [
            (*examples[piece.doc_id], slice(piece.start, piece.start + piece.length))
            for piece in pieces
        ]
        assert sequence.ids == b"".join(
            serialize_token_ids(ids[span]) for ids, _, span in spans
        ).ljust(256, b"\0")
        assert sequence.loss_mask == b"".join(
            mask[span] for _, mask, span in spans
        ).ljust(64, b"\0")
        assert len(sequence.segment_lengths) <= 4 and sum(sequence.loss_mask) <= 24
    min_sequences = sum(sum(mask) for _, _, mask in rows) / limits.loss_tokens
    assert len(sequences) < 1.1 * min_sequences


def test_packing_is_independent_of_partitioning_and_handles_duplicate_rows(spark):
    rows = [(doc_id, 0, doc_id % 50 + 1, 1) for doc_id in range(300)] + [
        (7, 0, 8, 1)
    ] * 300
    pieces = make_df(
        spark, "doc_id long, start long, length long, loss_tokens long", rows
    )
    plans = [
        pack_pieces(pieces.repartition(n), SequenceLimits(tokens=64), pool_size=50)
        for n in (1, 5)
    ]
    assert collect_sorted_rows(plans[0]) == collect_sorted_rows(plans[1])
    assert sum(map(len, group_by_sequence(plans[0].collect()).values())) == len(rows)
