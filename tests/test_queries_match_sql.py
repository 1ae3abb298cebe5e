"""Compare every query that has a SQL equivalent against its DuckDB reference result."""

import importlib

import pytest

from perplake.cli import discover_queries
from tests.background import in_background
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()


def expected_sql(query_name):
    package = QUERIES[query_name].__module__.removesuffix(".queries")
    return getattr(
        importlib.import_module(f"{package}.duckdb_sql"), query_name.upper(), None
    )


def build_query_cases():
    """Yield (query name, dataset) pairs for queries that have reference SQL.

    All run on the edge-case dataset. All but ingest and streaming also run on the sample dataset.
    """
    for name, query in QUERIES.items():
        if expected_sql(name):
            yield name, "odd"
            if not {"ingest", "streaming"} & set(query.__module__.split(".")):
                yield name, "sample"


@pytest.fixture(scope="module")
def compared_rows(request, spark, odd_dir, sample_dir):
    def compare(name, tables):
        data_dir = odd_dir if tables == "odd" else sample_dir
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), expected_sql(name), data_dir
        )

    with in_background(request, compare, "name", "tables") as comparisons:
        yield comparisons


@pytest.mark.parametrize("name, tables", list(build_query_cases()))
def test_query_matches_reference_sql(compared_rows, name, tables):
    assert compared_rows[name, tables].result() > 0
