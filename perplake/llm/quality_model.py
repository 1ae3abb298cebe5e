"""Logistic regression on hashed word and character n-grams, with calibrated probabilities.

A bounded sample of labelled documents is split into cross-validation folds. One task per fold
trains on the other folds and scores the held-out one. The models are averaged, and the out-of-fold
scores are used to calibrate probabilities with Platt scaling (Platt, "Probabilistic outputs for
support vector machines", 1999).
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from perplake.functions.columns import explode_literals
from perplake.llm.batches import (
    EncodedWords,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_bounds,
    split_words,
    rolling_hashes,
)
from perplake.session import task_count

# N-grams use roughly 40 times as much memory as the source text.
NGRAM_SLICE_BYTES = 1 << 18

_BUCKET_BITS = 18
_WORD_ORDERS, _CHAR_ORDERS = (1, 2), (2, 4)
_FOLDS, _EPOCHS, _FIRST_STEP = 4, 10, 4.0
_FIT_SCHEMA = "fold long, weights binary, bias double, scores binary, is_good binary"


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier where the log odds that a text is good are ``features @ weights + bias``."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array, words: EncodedWords) -> np.ndarray:
        rows, buckets, values = _extract_features(texts, words)
        return _sigmoid(
            np.bincount(rows, self.weights[buckets] * values, len(texts)) + self.bias
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 5000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train on the full text of at most ``max_training_rows`` labelled rows, sampled by id hash.

    Labels are 1 for good and 0 for bad; conflicting labels for an id resolve to the minimum. Null
    labels, ids and texts are skipped, as are labels with no matching document. Unless both classes
    are present in the sample, the model predicts 0.5 for every text.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    is_good = (F.min(label_column).cast("double") > 0).alias("is_good")
    valid_labels = labels.groupBy(col(id_column).alias("id")).agg(is_good).dropna()
    hash_order = (xxhash64("id"), "id")
    sampled_labels = (
        valid_labels.join(texts, "id", "left_semi")
        .orderBy(*hash_order)
        .limit(max_training_rows)
    )
    examples = (
        texts.dropna()
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "is_good")
        .agg(F.min("text").alias("text"))
        # Assign duplicate texts to the same fold so leakage does not inflate the held-out scores.
        .withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)))
        .withColumn("held_out", explode_literals(range(_FOLDS)))
    )
    fold_results = (
        examples.repartitionById(task_count(docs.sparkSession), "held_out")
        .groupBy("held_out")
        .applyInArrow(_fit_fold, _FIT_SCHEMA)
        .collect()
    )

    def concat_folds(field: str, dtype: type) -> np.ndarray:
        return np.frombuffer(
            b"".join(result[field] for result in sorted(fold_results)), dtype
        )

    held_out_labels = concat_folds("is_good", bool)
    if held_out_labels.all() or not held_out_labels.any():
        return QualityModel(np.zeros(1 << _BUCKET_BITS, np.float32), 0.0)
    slope, intercept = fit_calibration(
        concat_folds("scores", np.float64), held_out_labels
    )
    weights = concat_folds("weights", np.float32).reshape(_FOLDS, -1).mean(axis=0)
    bias = math.fsum(result["bias"] for result in fold_results) / _FOLDS
    return QualityModel(slope * weights, slope * bias + intercept)


def fit_calibration(scores: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, lightly regularized toward the identity."""
    num_positive = is_good.sum()
    num_negative = (~is_good).sum()
    targets = np.where(
        is_good, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([scores, np.ones_like(scores)])
    params = prior = np.array([1.0, 0.0])
    # Each iteration minimizes a quadratic upper bound on the loss, so it cannot overshoot.
    while True:
        abs_logits = np.maximum(np.abs(inputs @ params), 1e-6)
        curvature = (
            inputs.T * (np.tanh(abs_logits / 2) / (2 * abs_logits))
        ) @ inputs + np.eye(2)
        prev_params = params
        params = np.linalg.solve(curvature, inputs.T @ (targets - 0.5) + prior)
        if np.abs(params - prev_params).max() < 1e-6:
            return float(params[0]), float(params[1])


def _fit_fold(examples: pa.Table) -> pa.Table:
    """Fit the training folds with stochastic gradient descent and score the held-out fold."""
    examples = examples.sort_by("id")
    texts, vectors = examples["text"].combine_chunks(), []
    for start, stop in slice_bounds(texts, NGRAM_SLICE_BYTES):
        rows, buckets, values = _extract_features(
            texts[start:stop], split_words(texts[start:stop])
        )
        buckets, offsets = buckets.astype(np.int32), rows.searchsorted(
            np.arange(stop - start + 1)
        )
        vectors += [
            (buckets[begin:end], values[begin:end]) for begin, end in pairwise(offsets)
        ]

    fold = examples["held_out"][0].as_py()
    is_good = examples["is_good"].to_numpy()
    is_held_out = examples["fold"].to_numpy() == fold
    weights, bias, rng = (
        np.zeros(1 << _BUCKET_BITS, np.float32),
        0.0,
        np.random.RandomState(0),
    )

    def score(row: int) -> float:
        buckets, values = vectors[row]
        return float(weights.take(buckets) @ values) + bias

    for learning_rate in np.linspace(_FIRST_STEP, 0, _EPOCHS, endpoint=False):
        for row in rng.permutation(np.flatnonzero(~is_held_out)):
            update = float(learning_rate * (is_good[row] - _sigmoid(score(row))))
            np.add.at(weights, vectors[row][0], update * vectors[row][1])
            bias += update / _EPOCHS
    result = {
        "fold": fold,
        "weights": weights.tobytes(),
        "bias": bias,
        "scores": np.array(
            [score(row) for row in np.flatnonzero(is_held_out)]
        ).tobytes(),
        "is_good": is_good[is_held_out].tobytes(),
    }
    return pa.Table.from_pylist([result])


def _extract_features(
    texts: pa.Array, words: EncodedWords
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors as row, bucket and value arrays, sorted by row.

    Each value is the square root of the bucket's relative n-gram frequency, giving unit L2 norm.
    """
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    character_offsets = lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )
    ngram_sources = [
        (words.hashes(), words.offsets, _WORD_ORDERS),
        (code_points, character_offsets, _CHAR_ORDERS),
    ]
    key_type = np.min_scalar_type(len(texts) << _BUCKET_BITS)
    keys = []
    for tokens, offsets, orders in ngram_sources:
        row_prefixes = offsets_to_row_indices(offsets).astype(key_type) << _BUCKET_BITS
        for order in orders:
            buckets = (rolling_hashes(tokens, order) >> (64 - _BUCKET_BITS)).astype(
                key_type
            )
            start_prefixes = row_prefixes[: len(buckets)]
            end_prefixes = row_prefixes[order - 1 :]
            keys.append((start_prefixes | buckets)[start_prefixes == end_prefixes])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    keys = keys.astype(np.int64)
    rows = keys >> _BUCKET_BITS
    values = np.sqrt(counts / np.bincount(rows, counts)[rows], dtype=np.float32)
    return rows, keys & ((1 << _BUCKET_BITS) - 1), values


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
