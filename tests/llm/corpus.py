"""Synthetic test documents and reference encodings from the tokenizers library."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from perplake.llm.tokens import load_tokenizer, read_tokenizer
from tests.builders import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Synthetic edge cases for splitting, tokenization and decoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "It's  they'll\t'S'd  \r\n x\x0b\x0cy\x1cz ",
    "naïve\u00a0 ÉCOLE\u2003\n ΟΔΟΣ İ e\u0301 \u0301x\x85 y",
    "日本語のテキスト 🙂🙂 \x00 nul \ufffd",
    "a  <|endoftext|> b<|startoftext|><|endoftext|>",
    "# * $ % & | < > 1234567 3.14",
]

# Extra input columns whose names collide with the operators' internal column names.
CONFLICTING_COLUMNS = (
    "id ids key _key node size range _range position _position _origin document _document _found"
    " count content tree leaf token address _address _winner _verdict _runs _pool"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        "".join(string.ascii_lowercase[int(d)] for d in str(n)) for n in word_ids
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def preserves_conflicting_columns(result: DataFrame) -> bool:
    return result.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        ("extra",) * len(CONFLICTING_COLUMNS)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and very long texts, a duplicate row, and duplicate and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000)]))
    return [*rows, rows[5], (4, "another text"), (None, "no id"), (None, None)]


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = load_tokenizer(read_tokenizer(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
