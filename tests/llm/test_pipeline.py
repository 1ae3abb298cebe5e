import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run
from perplake.folders import materialize
from tests.builders import make_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

BANNER = "a made-up banner that many documents carry"


def make_documents(spark, rows):
    metadata_cols = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(metadata_cols)


def write_tables(spark, data_dir, docs, labels):
    pq.write_table(docs.toArrow(), data_dir / "documents.parquet")
    labels_df = make_df(spark, "doc_id long, quality int", labels)
    pq.write_table(labels_df.toArrow(), data_dir / "labels.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [(n, f"{generate_text(n, 200)}\n{BANNER}") for n in range(20)]
    # Synthetic spam.
    spam = [(100 + n, generate_text(n, 80).replace(" ", "!!! $$$ ")) for n in range(20)]
    exact_dup = (50, clean[3][1])
    near_dup = (51, f"{generate_text(4, 200)} more")
    too_short = (52, "too short")
    docs = make_documents(
        spark, [*clean, *spam, exact_dup, near_dup, too_short, (53, None)]
    )
    write_tables(
        spark,
        tmp_path,
        docs,
        [(doc_id, int(doc_id < 100)) for doc_id, _ in clean[2:] + spam[2:]],
    )

    doc_ids_by_stage = []
    for _, stage in STAGES[:-1]:
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs = result
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [[*range(20), 50, 51], [*range(20), 51], [*range(20)]]
    assert [row.doc_id for row in docs.collect() if BANNER in row.text] == [0]
    assert docs.filter("n_chars <> length(text)").isEmpty()
    assert {piece.doc_id for piece in run(spark, str(tmp_path)).collect()} == set(
        range(20)
    )


@pytest.mark.parametrize(
    "stage, rows",
    [
        ("quality_rules", 1),
        ("line_dedup", 15),
        ("minhash_near_dedup", 14),
        ("packing", None),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, rows):
    docs = make_documents(spark, make_edge_case_rows())
    write_tables(spark, tmp_path, docs, [])
    result = dict(STAGES)[stage](spark, docs, str(tmp_path))
    assert (
        result.count() == rows
        if rows
        else result.filter("start = 0").count() == docs.count()
    )


def test_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, make_documents(spark, []), [])
    assert run(spark, str(tmp_path)).collect() == []
