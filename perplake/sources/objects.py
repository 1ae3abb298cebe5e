"""Read and write whole files as rows of ``object_key`` (a relative path) and ``content``."""

import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perplake.folders import Folder
from perplake.session import file_task_count

OBJECT_SCHEMA = "object_key string, content binary"

# Exceptions raised when opening or decoding a missing, inaccessible or corrupt file.
READ_ERRORS = (pa.ArrowException, OSError, ValueError)

_ENTRY_SCHEMA = pa.schema({"object_key": pa.string(), "is_folder": pa.bool_()})
_ENTRIES_PER_BATCH = 4096


def list_objects(
    spark: SparkSession, root: str, folder: str, pattern: str
) -> DataFrame:
    """Recursively list the ``object_key`` of each file matching ``pattern`` under ``root/folder``.

    Listing runs on the executors and is repartitioned after each of the top directory levels.
    Unlike a Spark scan, it includes empty files and names starting with a dot or an underscore.
    """
    uri = Folder(spark, root).path

    def expand_directories(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_arrow_filesystem(uri)
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            entries = (
                {
                    "object_key": entry.path[len(root_path) + 1 :],
                    "is_folder": not entry.is_file,
                }
                for key in batch["object_key"].filter(batch["is_folder"])
                for entry in filesystem.get_file_info(
                    fs.FileSelector(f"{root_path}/{key}", True, recursive)
                )
                if (entry.is_file and fnmatchcase(entry.base_name, pattern))
                or (entry.type == fs.FileType.Directory and not recursive)
            )
            for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(entry_batch), _ENTRY_SCHEMA)

    entries_df = spark.createDataFrame(pa.table([[folder], [True]], _ENTRY_SCHEMA))
    for recursive in (False, False, True):
        expanded_df = entries_df.mapInArrow(
            partial(expand_directories, recursive=recursive), entries_df.schema
        )
        entries_df = expanded_df.repartition(file_task_count(spark), "object_key")
    return entries_df.select("object_key")


def read_objects(
    spark: SparkSession, root: str, folder: str, pattern: str
) -> DataFrame:
    """Read the files found by ``list_objects``; ``content`` is null for unreadable files."""
    uri = Folder(spark, root).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_arrow_filesystem(uri)
        for batch in batches:
            for index, key in enumerate(batch["object_key"]):
                try:
                    with filesystem.open_input_file(f"{root_path}/{key}") as source:
                        content = pa.array([source.read()], pa.binary())
                except READ_ERRORS:
                    content = pa.nulls(1, pa.binary())
                yield batch.slice(index, 1).append_column("content", content)

    return list_objects(spark, root, folder, pattern).mapInArrow(
        read_partition, OBJECT_SCHEMA
    )


def describe_error(error: Exception) -> str:
    return str(error) or type(error).__name__


def write_objects(objects_df: DataFrame, root: str) -> int:
    """Write each row as a file under ``root``, which must not exist, and return the file count.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.
    Keys that would escape the root or that refer to a directory are skipped.
    """
    folder = Folder(objects_df.sparkSession, root)
    if folder.exists():
        raise FileExistsError(folder.path)
    folder.create()
    uri = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_arrow_filesystem(uri)
        for batch in batches:
            for key, content in zip(batch["object_key"], batch["content"], strict=True):
                parent, name = f"{root_path}/{key}".rsplit("/", 1)
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                filesystem.create_dir(parent)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{parent}/{name}")
            yield batch.select(["object_key"])

    is_unsafe = col("object_key").rlike(r"(\A|/)\.{0,2}(/|\z)")
    valid_df = objects_df.filter(~is_unsafe).select("object_key", "content")
    return valid_df.mapInArrow(write_partition, "object_key string").count()


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified URI to a PyArrow filesystem and path for use on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
