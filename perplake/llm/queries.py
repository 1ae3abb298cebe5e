"""Queries that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    when,
    xxhash64,
)

from perplake.folders import scratch_path
from perplake.llm.bpe import decode_ids, encode_texts
from perplake.llm.embedding_dedup import find_near_duplicate_vectors
from perplake.llm.line_dedup import remove_repeated_lines
from perplake.llm.minhash import find_near_duplicate_documents
from perplake.llm.packing import SequenceLimits, split_examples, pack_pieces
from perplake.llm.quality import VERDICT_COLUMNS, evaluate_quality
from perplake.llm.quality_model import train_quality_model
from perplake.llm.sharding import assign_shards
from perplake.llm.token_files import read_token_files, write_corpus
from perplake.llm.tokens import SharedTokenizer, read_tokenizer, make_tokenize_transform
from perplake.llm.url_filters import Rule, apply_url_rules, create_rules_df
from perplake.session import apply_defaults

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SITE_RULES = (
    Rule("block", "net", "/", priority=1),
    Rule("allow", "example.net", "/en/", priority=1),
    Rule("block", "example.com", "/de/", priority=1),
    Rule("allow", "org", "/fr/", priority=1),
)
# Hostname keywords that indicate gambling, pharmacy and adult spam.
SPAM_WORDS = ("bets", "betting", "casino", "pills", "poker", "porn", "viagra", "xxx")

# Spark's 64 MB default uses too much memory when each Python worker holds several copies.
_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    if spark.conf.get(_ARROW_BATCH_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_CONF)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Shuffle documents into shards of similar byte size, keeping identical texts adjacent."""
    docs = read_table(spark, data_dir, "documents")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    return assign_shards(docs, shards, key=xxhash64("text"), size=size).select(
        "doc_id",
        size.alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = SharedTokenizer(spark, read_tokenizer(BYTE_TOKENIZER, tokenizer_dir))
    return encode_texts(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_ids("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by at least 80% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_documents(docs, shingle_words=4, percent=80)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by a site ``rule``, falling back to a spam ``pattern``."""
    spam_rules = [Rule("block", f"*^{word}^*") for word in SPAM_WORDS]
    rules = create_rules_df(spark, [*SITE_RULES, *spam_rules])
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        when(col("priority") > 0, col("rule")).alias("rule"),
        "verdict",
        when(col("priority") == 0, col("rule")).alias("pattern"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of token ids."""
    limits = SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
    tokenizer = SharedTokenizer(
        docs.sparkSession, read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    )
    pieces = split_examples(
        docs, limits, encode=make_tokenize_transform(tokenizer, end_id=0)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "loss_tokens",
    )
    return pack_pieces(pieces, limits).drop("loss_tokens")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and evaluate the quality of all documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, model).select("doc_id", *VERDICT_COLUMNS)


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, to ``path`` or to scratch space, and read them back."""
    path = path or scratch_path(spark, "tokens")
    tokenizer = SharedTokenizer(spark, read_tokenizer(WORD_TOKENIZER, tokenizer_dir))
    write_corpus(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed runs."""
    n_removed_lines = aggregate(
        "removed_runs.n_lines", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", n_removed_lines.alias("n_removed_lines"), "removed_runs"
    )
