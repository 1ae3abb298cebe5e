"""Inspect table partitions on the executors using directory listings and Parquet footers."""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from perplake.sources.objects import (
    READ_ERRORS,
    resolve_arrow_filesystem,
    describe_error,
)

# Spark's placeholder for an empty partition value, and the characters it escapes in other values.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

_FILE_STRUCT = pa.struct(
    {
        "folder": pa.string(),
        "name": pa.string(),
        "rows": pa.int64(),
        "last_time": pa.int64(),
        "problem": pa.string(),
    }
)


def partition_folder(level: str, value: str) -> str:
    escaped = _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{level}={escaped or HIVE_DEFAULT_PARTITION}"


def partition_value(folder: str) -> str:
    escaped = folder.partition("=")[2]
    return "" if escaped == HIVE_DEFAULT_PARTITION else unquote(escaped)


def is_data_file(entry: fs.FileInfo) -> bool:
    return entry.is_file and not entry.base_name.startswith((".", "_"))


def list_partition_values(uri: str, level: str) -> list[str]:
    """List the values of partition column ``level`` from the directories directly under ``uri``."""
    filesystem, root_path = resolve_arrow_filesystem(uri)
    names = (
        entry.base_name
        for entry in filesystem.get_file_info(fs.FileSelector(root_path, True))
    )
    return [partition_value(name) for name in names if name.startswith(f"{level}=")]


def list_partition_files(
    uri: str, partition_cols: Sequence[str], time_col: str | None, verify_from: Column
) -> Column:
    """Return an array column listing the data files in each row's partition of the ``uri`` table.

    Each entry has a table-relative ``folder`` and a ``name``. If ``time_col`` is given, it also has
    ``rows`` and ``last_time``, or an error message in ``problem`` if the file is unreadable.

    Args:
        verify_from: Files with data at or after this time are fully scanned to verify their
            contents. For other files, only the footer is read. May be null.
    """

    def read_file_stats(
        filesystem: fs.FileSystem, path: str, verify_from_ms: int | None
    ) -> dict:
        try:
            with filesystem.open_input_file(path) as source:
                parquet_file = pq.ParquetFile(source, page_checksum_verification=True)
                footer = parquet_file.metadata
                time_index = parquet_file.schema.names.index(time_col)
                row_groups = map(footer.row_group, range(footer.num_row_groups))
                last_time = max(
                    group.column(time_index).statistics.max for group in row_groups
                )
                if verify_from_ms is not None and last_time >= verify_from_ms:
                    parquet_file.scan_contents()
                return {"rows": footer.num_rows, "last_time": last_time}
        except READ_ERRORS as error:
            return {"problem": f"unreadable file {path}: {describe_error(error)}"}

    def inspect_partition(
        verify_from_ms: int | None, *partition_values: str
    ) -> Iterator[dict]:
        filesystem, root_path = resolve_arrow_filesystem(uri)
        partition_path = "/".join(
            [root_path, *map(partition_folder, partition_cols, partition_values)]
        )
        for entry in filesystem.get_file_info(
            fs.FileSelector(partition_path, True, recursive=True)
        ):
            if is_data_file(entry):
                folder, name = entry.path[len(root_path) + 1 :].rsplit("/", 1)
                stats = (
                    read_file_stats(filesystem, entry.path, verify_from_ms)
                    if time_col
                    else {}
                )
                yield {"folder": folder, "name": name} | stats

    @arrow_udf(from_arrow_type(pa.list_(_FILE_STRUCT)))
    def inspect_partitions_udf(*columns: pa.Array) -> pa.Array:
        rows = zip(*[column.to_pylist() for column in columns], strict=True)
        return pa.array(
            [list(inspect_partition(*row)) for row in rows], pa.list_(_FILE_STRUCT)
        )

    return inspect_partitions_udf.asNondeterministic()(
        verify_from.cast("bigint"), *partition_cols
    )
