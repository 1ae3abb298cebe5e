"""Register Parquet directories as external tables in the Spark catalog."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import Row, SparkSession

from perplake.folders import Folder, ScratchSpace
from perplake.session import apply_defaults
from perplake.sources.files import HIVE_DEFAULT_PARTITION

_PARTITIONS_PER_STATEMENT = 1000


def generate_database_name() -> str:
    return f"perplake_{uuid.uuid4().hex[:12]}"


def create_database(spark: SparkSession, database: str, path: str) -> None:
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"not a plain database name: {database!r}")
    location = _quote_sql_string(Folder(spark, path).path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a database and drop it on exit, leaving its external tables' files in place."""
    database = generate_database_name()
    with ScratchSpace(spark) as scratch_dir:
        create_database(spark, database, scratch_dir.path)
        try:
            yield database
        finally:
            spark.sql(f"DROP DATABASE {database} CASCADE")


def create_external_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: str,
    partition_cols: Sequence[str],
) -> None:
    """Create an external table whose columns match the files' columns case-insensitively.

    Repeated calls do not modify the data files.
    """
    apply_defaults(spark)
    folder = Folder(spark, path)
    folder.create()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {_quote_sql_string(folder.path)}"
    )
    spark.catalog.recoverPartitions(table_name)


def add_partitions(
    spark: SparkSession, table_name: str, partitions: Sequence[Row]
) -> None:
    """Register the given partitions with a table without scanning its other partitions."""

    def format_partition_spec(partition: Row) -> str:
        column_values = partition.asDict().items()
        assignments = (
            f"{column} = {_quote_sql_string(str(value) or HIVE_DEFAULT_PARTITION)}"
            for column, value in column_values
        )
        return f"PARTITION ({', '.join(assignments)})"

    for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(format_partition_spec, batch))}"
        )


def _quote_sql_string(text: str) -> str:
    # An unescaped "${" would trigger Spark SQL variable substitution.
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"
