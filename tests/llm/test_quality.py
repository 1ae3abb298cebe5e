import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from perplake.llm.duckdb_sql import TEXT_STATISTICS
from perplake.llm.quality import evaluate_quality, filter_by_quality
from perplake.llm.quality_model import fit_calibration, train_quality_model
from perplake.llm.queries import document_quality, read_table
from perplake.llm.text_statistics import STATISTICS
from tests.builders import make_df
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def untrained(spark):
    return train_quality_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))


def test_sample_statistics_match_reference_sql(spark, sample_dir):
    result = document_quality(spark, sample_dir).drop("kept", "probability")
    assert assert_matches_sql(result, TEXT_STATISTICS, sample_dir)


def test_edge_case_statistics_match_reference_sql(spark, tmp_path, untrained):
    repetition_cases = [
        "a a a a",
        "a b c",
        "a b c",
        "a b c x a b c A b c",
        "x\n \nx\n \nx \n\nx\r\n",
        "a b",
    ]
    length_cases = [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 60_000),
        generate_text(3, 3000, vocabulary=15),
    ]
    docs = documents(
        spark, list(enumerate([*EDGE_CASE_TEXTS, *repetition_cases, *length_cases]))
    )
    pq.write_table(
        docs.select("doc_id", "text").toArrow(), tmp_path / "documents.parquet"
    )
    scored_docs = evaluate_quality(docs.withColumn("kept", lit("stale")), untrained)
    stats = scored_docs.select("doc_id", *STATISTICS, "base_failed")
    assert_matches_sql(stats, TEXT_STATISTICS, str(tmp_path))
    assert scored_docs.where("kept = base_failed OR probability <> 0.5").isEmpty()
    assert preserves_conflicting_columns(scored_docs)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.where("doc_id % 3 > 0"))
    held_out = evaluate_quality(docs, model).join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    predictions = (
        held_out.where("NOT base_failed")
        .select("quality", "kept", "probability")
        .toPandas()
    )
    assert (
        len(predictions) > 100
        and (predictions.kept == predictions.quality).mean() > 0.97
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.quality.mean(), abs=0.04
    )


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=50_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(1 - 3 * scores))
    assert fit_calibration(scores, labels) == pytest.approx((3, -1), abs=0.1)


def test_training_handles_edge_case_rows_and_labels(spark):
    # Synthetic spam.
    spam = [(100 + n, generate_text(n, 80).replace(" ", "!!! $$$ ")) for n in range(20)]
    clean = [(200 + n, generate_text(50 + n, 80)) for n in range(20)]
    label_rows = [(doc_id, int(doc_id >= 200)) for doc_id, _ in spam[2:] + clean[2:]]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*label_rows, *label_rows, (0, 1), (1, 0), (4, None), (None, 1), (999, 0)],
    )
    docs = documents(spark, [*make_edge_case_rows(), *spam, *clean, clean[0]])
    filtered_docs = filter_by_quality(docs, train_quality_model(docs, labels))
    assert filtered_docs.columns == docs.columns
    assert sorted(
        doc_id for (doc_id,) in collect_sorted_rows(filtered_docs.select("doc_id"))
    ) == [10, 200, *range(200, 220)]


def test_empty_input(spark, untrained):
    assert evaluate_quality(documents(spark, []), untrained).collect() == []
