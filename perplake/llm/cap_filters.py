"""Spherical-cap filters from random product codes.

A filter is a direction that matches the unit vectors whose cosine with it exceeds a threshold.
Similar vectors share filters far more often than unrelated ones. The millions of directions are
never materialized. After a random rotation, the coordinates are split into blocks, each with a small
random codebook, and a direction consists of one codeword per block. List decoding then finds all
filters that match a vector in time roughly proportional to their number (Becker, Ducas, Gama and
Laarhoven, "New directions in nearest neighbor searching with applications to lattice sieving", 2016).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from perplake.llm.batches import lengths_to_offsets

# Low-dimensional vectors are embedded in this many dimensions, where small caps still span a wide angle.
_MIN_DIMENSIONS = 64
_MAX_BLOCK_WORDS = 2048
# Misses within a code are correlated, so many codes with few matches each give better recall.
_FILTERS_PER_CODE = 4
# Expected number of unrelated vectors that collide with a vector on a given filter.
_MAX_FALSE_POSITIVE_RATE = 0.05
_TRIAL_PAIRS = 2048
_VECTOR_BATCH_SIZE = 128


@dataclass(frozen=True)
class FilterDesign:
    """Parameters for a set of independent product codes that every task generates identically."""

    length: int
    blocks: int
    block_length: int
    block_words: int
    level: float
    codes: int = 1


def design_filters(
    dimensions: int, n_vectors: int, threshold: float, miss_rate: float
) -> FilterDesign:
    """Choose the cap size from the vector count, and the number of codes from ``miss_rate``.

    After a random rotation, the collision probability depends only on a pair's angle, so a code's
    recall at the threshold is estimated from random pairs without reading the data.
    """
    cap_area = _MAX_FALSE_POSITIVE_RATE / (n_vectors + 1 / _MAX_FALSE_POSITIVE_RATE**2)
    n_directions = _FILTERS_PER_CODE / cap_area
    n_blocks = math.ceil(math.log(n_directions, _MAX_BLOCK_WORDS))
    block_length = math.ceil(max(dimensions, _MIN_DIMENSIONS) / n_blocks)
    min_score = _cap_threshold(n_blocks * block_length, cap_area)
    base_design = FilterDesign(
        dimensions,
        n_blocks,
        block_length,
        math.ceil(n_directions ** (1 / n_blocks)),
        min_score,
    )

    trial_design = replace(base_design, length=n_blocks * block_length)
    anchors, orthogonal = _l2_normalize(
        np.random.RandomState(1).normal(size=(2, _TRIAL_PAIRS, trial_design.length))
    )
    orthogonal = _l2_normalize(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    neighbors = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
    filter_ids, offsets = CapFilters(trial_design).passed(
        np.concatenate([anchors, neighbors])
    )
    filter_sets = [set(ids.tolist()) for ids in np.split(filter_ids, offsets[1:-1])]
    n_missed = sum(
        map(set.isdisjoint, filter_sets[:_TRIAL_PAIRS], filter_sets[_TRIAL_PAIRS:])
    )
    return replace(
        base_design,
        codes=math.ceil(math.log(miss_rate, (n_missed + 1) / (_TRIAL_PAIRS + 2))),
    )


class CapFilters:
    def __init__(self, design: FilterDesign):
        rng = np.random.RandomState(0)
        dimensions = design.blocks * design.block_length
        self._design, self._codes = design, []
        for _ in range(design.codes):
            rotation = np.linalg.qr(rng.normal(size=(dimensions, design.length))).Q.T
            codebooks = rng.normal(
                size=(design.blocks, design.block_words, design.block_length)
            )
            codebooks = _l2_normalize(codebooks).swapaxes(1, 2) / math.sqrt(
                design.blocks
            )
            self._codes.append(
                (rotation.astype(np.float32), codebooks.astype(np.float32))
            )

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's matching filter ids, ascending, as flat values and offsets."""
        row_indices, filter_ids = [], []
        for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
            batch = unit_vectors[start : start + _VECTOR_BATCH_SIZE].astype(np.float32)
            for code_index, (rotation, codebooks) in enumerate(self._codes):
                subvectors = (
                    (batch @ rotation)
                    .reshape(len(batch), len(codebooks), -1)
                    .swapaxes(0, 1)
                )
                rows, local_ids = list_decode(
                    subvectors @ codebooks, self._design.level
                )
                row_indices.append(start + rows)
                filter_ids.append(
                    code_index * self._design.block_words ** len(codebooks) + local_ids
                )
        row_indices = np.concatenate(row_indices)
        ids_by_row = np.concatenate(filter_ids)[np.argsort(row_indices, kind="stable")]
        return ids_by_row, lengths_to_offsets(
            np.bincount(row_indices, minlength=len(unit_vectors))
        )


def list_decode(scores: np.ndarray, min_score: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector index and filter id of each codeword combination reaching ``min_score``.

    ``scores`` has shape (blocks, vectors, codewords), and a combination takes one codeword per block.
    A prefix is pruned unless the best codewords of the remaining blocks would bring its total to
    ``min_score``, so every explored prefix yields a result.
    """
    max_scores = scores.max(axis=2)
    remaining_bounds = np.cumsum(max_scores[::-1], axis=0)[::-1] - max_scores
    rows = np.arange(scores.shape[1])
    sums = np.zeros(len(rows), scores.dtype)
    filter_ids = np.zeros(len(rows), np.int64)
    for block_scores, max_remaining in zip(scores, remaining_bounds, strict=True):
        is_feasible = (
            block_scores[rows] >= (min_score - sums - max_remaining[rows])[:, None]
        )
        prefix, codeword = np.divmod(np.flatnonzero(is_feasible), scores.shape[2])
        rows = rows[prefix]
        sums = sums[prefix] + block_scores[rows, codeword]
        filter_ids = filter_ids[prefix] * scores.shape[2] + codeword
    return rows, filter_ids


def _cap_threshold(dimensions: int, area: float) -> float:
    """Return the cosine threshold of a cap that covers the fraction ``area`` of the sphere."""
    cosines = np.linspace(1, 0, 20_001)
    cumulative_area = np.cumsum((1 - cosines**2) ** ((dimensions - 3) / 2))
    return float(
        cosines[np.searchsorted(cumulative_area, 2 * area * cumulative_area[-1])]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
