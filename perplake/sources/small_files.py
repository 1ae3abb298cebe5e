"""Read and write tables with many small Parquet files, using Arrow inside Spark tasks.

Spark's reader and writer have milliseconds of overhead per file, and list or commit every file on
the driver. With one partition per series, that overhead far exceeds the cost of the data itself.
Here Spark still shuffles and sorts the rows, and each task only encodes or decodes its own files.
"""

import itertools
import secrets
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perplake.session import file_task_count
from perplake.sources.files import is_data_file, partition_folder, partition_value
from perplake.sources.objects import (
    READ_ERRORS,
    resolve_arrow_filesystem,
    describe_error,
)

_ROWS_PER_BATCH = 65_536
_FILES_PER_BATCH = 256

# File names identify the run that wrote them and sort in write order within that run.
_RUN = uuid.uuid4()
_WRITES = itertools.count()


def write_files(
    rows: DataFrame,
    uri: str,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str],
    rows_per_file: int,
    *,
    replacing: bool = False,
) -> pa.Table:
    """Write rows under ``uri``, partitioned by ``partition_cols`` and sorted by ``sort_cols``.

    A file becomes visible only once it is complete, and a retried task reuses the same file names.

    Args:
        replacing: Delete the files this run previously wrote to the target partitions. Partitions
            that contain any other data file are skipped.

    Returns:
        The ``partition_cols`` values of the skipped partitions, as strings.
    """
    run_prefix = f"part-{uuid.uuid5(_RUN, uri).hex}-"
    write_prefix = f"{run_prefix}{next(_WRITES):09d}-{secrets.token_hex(4)}"

    def write_partition(
        files: fs.FileSystem, folder: str, batches: Iterable[pa.RecordBatch]
    ) -> bool:
        files.create_dir(folder)
        entries = files.get_file_info(fs.FileSelector(folder)) if replacing else []
        existing_names = [entry.base_name for entry in entries if is_data_file(entry)]
        if not all(name.startswith(run_prefix) for name in existing_names):
            return False
        temp_paths = [
            _write_temp_file(files, folder, part)
            for part in _parts(batches, rows_per_file)
        ]
        for name in existing_names:
            if name < write_prefix:
                # Another attempt of this task may have already deleted the file.
                with suppress(FileNotFoundError):
                    files.delete_file(f"{folder}/{name}")
        for index, path in enumerate(temp_paths):
            files.move(path, f"{folder}/{write_prefix}-{index}.parquet")
        return True

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_filesystem(uri)
        skipped_partitions = []
        for values, group in itertools.groupby(
            _split_by_partition(batches, partition_cols), itemgetter(0)
        ):
            folder = "/".join(
                [base_path, *map(partition_folder, partition_cols, values)]
            )
            if not write_partition(filesystem, folder, map(itemgetter(1), group)):
                skipped_partitions.append(
                    dict(zip(partition_cols, values, strict=True))
                )
        yield pa.RecordBatch.from_pylist(
            skipped_partitions, pa.schema(dict.fromkeys(partition_cols, pa.string()))
        )

    # Nulls and empty strings map to the same partition directory, so they must go to the same task.
    string_cols = {
        col: coalesce(F.col(col).cast("string"), lit("")) for col in partition_cols
    }
    partitioned_df = rows.withColumns(string_cols).repartition(
        file_task_count(rows.sparkSession), *partition_cols
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *dict.fromkeys([*partition_cols, *sort_cols])
    )
    return sorted_df.mapInArrow(
        write_batches, sorted_df.select(*partition_cols).schema
    ).toArrow()


def read_files(listing_df: DataFrame, uri: str, schema: StructType) -> DataFrame:
    """Read the files under ``uri`` that ``listing_df`` identifies by ``folder`` and ``name``.

    Without a ``name`` column, each folder is listed at read time and all its data files are read.
    Partition values take precedence over file columns; a column missing from both is null.
    """
    arrow_schema = to_arrow_schema(schema)
    columns = schema.names

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_filesystem(uri)
        buffer, row_count = [], 0
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for folder, path in (
            file
            for entry in entries
            for file in _resolve_file_paths(filesystem, base_path, **entry)
        ):
            rows = _read_file(filesystem, path, columns)
            buffer.append((folder, rows))
            row_count += len(rows)
            if row_count >= _ROWS_PER_BATCH or len(buffer) == _FILES_PER_BATCH:
                yield from _concat_to_batches(buffer, arrow_schema)
                buffer, row_count = [], 0
        if buffer:
            yield from _concat_to_batches(buffer, arrow_schema)

    path_cols = [col for col in ("folder", "name") if col in listing_df.columns]
    partitioned_df = listing_df.select(*path_cols).repartition(
        file_task_count(listing_df.sparkSession), *path_cols
    )
    return partitioned_df.mapInArrow(read_batches, schema)


def _resolve_file_paths(
    files: fs.FileSystem, base_path: str, folder: str, name: str | None = None
) -> list[tuple[str, str]]:
    if name is not None:
        return [(folder, f"{base_path}/{folder}/{name}")]
    entries = files.get_file_info(fs.FileSelector(f"{base_path}/{folder}"))
    return [(folder, entry.path) for entry in entries if is_data_file(entry)]


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], partition_cols: Sequence[str]
) -> Iterator[tuple[tuple[str, ...], pa.RecordBatch]]:
    """Split batches at partition boundaries, yielding (partition values, data columns) pairs."""
    for batch in filter(len, batches):
        is_boundary = reduce(
            pc.or_,
            [pc.not_equal(batch[col][1:], batch[col][:-1]) for col in partition_cols],
        )
        starts = [
            0,
            *[index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()],
        ]
        partition_keys = zip(
            *[batch[col].take(starts).to_pylist() for col in partition_cols],
            strict=True,
        )
        data_batch = batch.drop_columns(list(partition_cols))
        for key, start, end in zip(
            partition_keys, starts, [*starts[1:], len(batch)], strict=True
        ):
            yield key, data_batch.slice(start, end - start)


def _parts(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch.slice(0, size - row_count))
            row_count = row_count + len(buffer[-1])
            batch = batch.slice(len(buffer[-1]))
            if row_count == size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_temp_file(files: fs.FileSystem, folder: str, rows: pa.Table) -> str:
    buffer = pa.BufferOutputStream()
    pq.write_table(
        rows,
        buffer,
        use_dictionary=[
            field.name for field in rows.schema if pa.types.is_string(field.type)
        ],
        # Arrow omits NaN from min/max statistics for doubles, so Spark would wrongly skip files.
        write_statistics=[
            field.name for field in rows.schema if pa.types.is_integer(field.type)
        ],
        write_page_checksum=True,
        store_schema=False,
    )
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with files.open_output_stream(temp_path, compression=None) as stream:
        stream.write(buffer.getvalue())
    return temp_path


def _read_file(files: fs.FileSystem, path: str, columns: Sequence[str]) -> pa.Table:
    try:
        with files.open_input_file(path) as source:
            parquet = pq.ParquetFile(
                source, pre_buffer=False, page_checksum_verification=True
            )
            return parquet.read(columns, use_threads=False)
    except READ_ERRORS as error:
        raise OSError(f"unreadable file {path}: {describe_error(error)}") from error


def _concat_to_batches(
    files: Sequence[tuple[str, pa.Table]], schema: pa.Schema
) -> list[pa.RecordBatch]:
    folders, tables = zip(*files, strict=True)
    rows = pa.concat_tables(tables, promote_options="permissive").combine_chunks()
    columns = {field.name: pa.nulls(len(rows), field.type) for field in schema}
    columns.update(zip(rows.column_names, rows.columns, strict=True))
    file_indices = np.repeat(np.arange(len(tables)), [len(table) for table in tables])
    for segments in zip(*[folder.split("/") for folder in folders], strict=True):
        values = pa.array(map(partition_value, segments), pa.string())
        columns[segments[0].partition("=")[0]] = values.take(file_indices)
    return pa.table(columns).select(schema.names).cast(schema).to_batches()
