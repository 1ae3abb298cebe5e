import io
import math
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from perplake.feeds import FUNDING, KLINES
from perplake.plans.lake.export import export_with_source_names
from perplake.sources.objects import OBJECT_SCHEMA, read_objects, write_objects
from tests.builders import list_data_files, make_df, hour, make_row
from tests.comparison import connect, collect_sorted_rows


def parquet(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def data_key(symbol, endpoint="fundingRate", period="None"):
    prefix = f"market-lake/endpoint={endpoint}/symbol={symbol}"
    return f"{prefix}/{symbol}-{endpoint}-period={period}.parquet"


def test_write_objects_rejects_path_traversal_and_existing_root(spark, tmp_path):
    keys = ["in/ok", "../out", "/absolute", "in/../../out", "folder/", ""]
    objects = make_df(spark, OBJECT_SCHEMA, [(key, b"x") for key in keys])
    root = f"{tmp_path}/root"
    assert write_objects(objects, root) == 1
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["ok"]
    assert collect_sorted_rows(read_objects(spark, root, "in", "*")) == [
        ("in/ok", b"x")
    ]
    with pytest.raises(FileExistsError):
        write_objects(objects, root)


def test_export_preserves_source_column_names_and_symbol(spark, tmp_path):
    tables = {
        feed: make_df(
            spark, feed.schema, [make_row(feed, "007", hour(n)) for n in (2, 1)]
        )
        for feed in (FUNDING, KLINES)
    }
    assert export_with_source_names(tables, f"{tmp_path}/lake") == 2
    funding, klines = (
        pq.ParquetFile(path).read() for path in sorted(list_data_files(tmp_path))
    )
    assert funding.column_names == ["symbol", "fundingTime", "fundingRate", "markPrice"]
    assert funding["fundingTime"].to_pylist() == [hour(1), hour(2)]
    assert "symbol" not in klines.column_names
