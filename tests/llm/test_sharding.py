import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, length, lit, when

from perplake.llm.queries import document_shards
from perplake.llm.sharding import assign_shards, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_rows,
    load_sample_texts,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def max_shard_skew(rows, num_shards):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(num_shards))
    return max(abs(size * num_shards / sizes.total() - 1) for size in sizes.values())


def test_sample_splits_into_eight_balanced_shards_without_python_udfs(
    spark, sample_dir
):
    result = document_shards(spark, sample_dir)
    rows = result.collect()
    encoded = {
        doc_id: text.encode() for doc_id, text in load_sample_texts(sample_dir).items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_contiguous_slots(rows)
    assert max_shard_skew(rows, 8) < 0.06
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_shards_are_ordered_by_key_and_only_hot_key_is_split(spark):
    key = when(col("id") % 3 == 0, 777).otherwise(col("id") % 5000)
    df = spark.range(30_000).withColumns({"key": key, "size": col("id") % 100 + 1})
    rows = assign_shards(df, 8, key="key", size="size", id_column="id").collect()
    assert_contiguous_slots(rows)
    assert max_shard_skew(rows, 8) < 0.02
    sort_keys = [
        (row.key, row.id) for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert sort_keys == sorted(sort_keys)
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert [key for key, count in shards_per_key.items() if count > 1] == [777]


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows()).withColumn("shard", lit("stale"))
    result = assign_shards(docs, 3, key="text", size=length("text"))
    assert_contiguous_slots(result.collect())
    assert preserves_conflicting_columns(result)
    write_shards(result, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards").filter("shard BETWEEN 0 AND 2")
    assert collect_sorted_rows(written.select("doc_id", "text")) == collect_sorted_rows(
        docs.select("doc_id", "text")
    )


def test_empty_input_produces_no_shards(spark):
    assert (
        assign_shards(documents(spark, []), 8, key="text", size="doc_id").collect()
        == []
    )
