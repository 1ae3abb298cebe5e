"""Document quality filtering with two base rules and a classifier, in one pass with no shuffle."""

from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from perplake.llm.batches import slice_bounds, split_words
from perplake.llm.columns import unique_column_name
from perplake.llm.quality_model import NGRAM_SLICE_BYTES, QualityModel
from perplake.llm.text_statistics import STATISTICS, text_statistics

_VERDICT_TYPES = dict.fromkeys(STATISTICS, "long") | {
    "base_failed": "boolean",
    "kept": "boolean",
    "probability": "double",
}
VERDICT_COLUMNS = tuple(_VERDICT_TYPES)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``text_statistics`` counts, ``base_failed``, ``kept`` and ``probability`` as columns.

    A text fails the base rules if it has too few words (as null and empty texts do) or too many
    repeated words. Otherwise it is kept if its predicted probability reaches ``min_probability``.
    Each row is evaluated independently on its full text, and no rows are dropped. Existing columns
    with the same names are overwritten.
    """
    verdict_column = unique_column_name(docs, "verdict")
    evaluated = docs.withColumn(
        verdict_column, _compute_verdict(text_column, model, thresholds)
    )
    return evaluated.withColumns(
        {name: col(verdict_column)[name] for name in _VERDICT_TYPES}
    ).drop(verdict_column)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with their columns unchanged."""
    return docs.filter(_compute_verdict(text_column, model, thresholds)["kept"])


def _compute_verdict(
    text_column: str, model: QualityModel, thresholds: QualityThresholds
) -> Column:
    min_words, max_repeat_percent, min_probability = astuple(thresholds)

    def evaluate_slice(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        counts = text_statistics(texts, words)
        is_repetitive = (
            100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < min_words) | is_repetitive
        probability = model.probabilities(texts, words)
        is_kept = ~base_failed & (probability >= min_probability)
        fields = [*counts.values(), base_failed, is_kept, probability]
        return pa.StructArray.from_arrays(fields, VERDICT_COLUMNS)

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _VERDICT_TYPES.items())
    )
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        bounds = slice_bounds(texts, NGRAM_SLICE_BYTES)
        return pa.concat_arrays(
            [evaluate_slice(texts[start:stop]) for start, stop in bounds]
        )

    return evaluate_batch(text_column)
