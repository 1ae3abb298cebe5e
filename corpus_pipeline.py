"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All stages except the last preserve the input columns, including any extra ones. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from perplake.folders import ScratchSpace, materialize
from perplake.llm.columns import unique_column_name
from perplake.llm.line_dedup import remove_repeated_lines
from perplake.llm.minhash import drop_near_duplicates
from perplake.llm.quality import filter_by_quality
from perplake.llm.quality_model import train_quality_model
from perplake.llm.queries import build_packing_plan, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the base rules and a classifier trained on ``labels``; drop null text."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence.

    Modified documents have ``n_chars`` recomputed and are dropped if no words remain. Other rows,
    including those with null text, pass through unchanged.
    """
    runs_column = unique_column_name(docs, "runs")
    has_removed_lines = size(runs_column) > 0
    return (
        remove_repeated_lines(docs, runs_column=runs_column)
        .filter(~has_removed_lines | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .drop(runs_column)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id per cluster.

    Duplicate rows are collapsed. Documents with null text or no words are kept without clustering.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 1,024-token sequence.

    Every row is packed; null text contributes only its end-of-document token.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = dict(STAGES).values()
    with ScratchSpace(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
