"""Extract the main text of web pages with a tree model trained on labelled pages."""

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from perplake.llm.batches import to_list_array, lengths_to_offsets, slice_bounds
from perplake.llm.outline import TAG_TO_GROUP, TEXT_TAG, parse_pages
from perplake.llm.tree_model import TreeModel, fit_tree_model


def train_extractor(
    labelled_pages: DataFrame, *, max_training_pages: int = 1000
) -> TreeModel:
    """Train on up to ``max_training_pages`` rows of ``html`` and its main ``text``, sampled by hash.

    The text has one line per block. Rows with a null in either column are dropped, and at least one
    row must remain.
    """
    valid_pages = labelled_pages.select("html", "text").dropna()
    sample = (
        valid_pages.orderBy(xxhash64("html", "text"))
        .limit(max_training_pages)
        .collect()
    )
    if not sample:
        raise ValueError("there is no labelled page to learn from")
    forest = parse_pages(row.html for row in sample)
    leaves = np.flatnonzero(forest.group == TAG_TO_GROUP[TEXT_TAG])
    page_starts = leaves.searchsorted(np.flatnonzero(forest.parent < 0))

    is_content = np.zeros(len(forest.texts), bool)
    for row, page_leaves in zip(sample, np.split(leaves, page_starts[1:]), strict=True):
        target_lines = [" ".join(line.split()) for line in row.text.split("\n")]
        matcher = SequenceMatcher(
            a=[forest.texts[leaf] for leaf in page_leaves],
            b=target_lines,
            autojunk=False,
        )
        for start, _, length in matcher.get_matching_blocks():
            is_content[page_leaves[start : start + length]] = True
    return fit_tree_model(forest, is_content)


def extract_main_text(
    pages: DataFrame,
    model: TreeModel,
    *,
    html_column: str = "html",
    min_probability: float = 0.5
) -> DataFrame:
    """Add or replace ``text`` with the predicted content blocks, one per line in page order.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    single ``<br>`` counts as whitespace, and two in a row end a block. Null HTML and pages without
    content produce an empty string. Each page is parsed in full and independently, without a
    shuffle, and no rows are dropped.
    """

    def extract_slice(html: pa.Array) -> pa.Array:
        forest = parse_pages(html.to_pylist())
        is_content = model.content_probabilities(forest) >= min_probability
        content_leaves = np.flatnonzero(
            is_content & (forest.group == TAG_TO_GROUP[TEXT_TAG])
        )
        blocks = pa.array(
            [forest.texts[leaf] for leaf in content_leaves.tolist()], pa.string()
        )
        offsets = lengths_to_offsets(
            np.bincount(forest.pages()[content_leaves], minlength=len(html))
        )
        return pc.binary_join(to_list_array(blocks, offsets), "\n")

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_slice(html[start:stop]) for start, stop in slice_bounds(html)]
        )

    return pages.withColumn("text", extract(html_column))
