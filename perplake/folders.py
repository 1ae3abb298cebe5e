"""Directory utilities and shared scratch space for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from perplake.session import is_local

# On the local file system, Hadoop writes a checksum sidecar per file, doubling the file count.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Folder:
    """Hadoop path wrapper for the metadata operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self.spark = spark
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def parquet_options(self) -> dict[str, str]:
        """Return write options that skip local checksum files, as Parquet has page checksums."""
        return _NO_CHECKSUM_OPTIONS if self.path.startswith("file:") else {}

    def subfolders(self) -> list[str]:
        """Return the sorted names of immediate subdirectories; empty if the path is missing."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._location)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def move(self, source: str, target: str) -> None:
        """Rename an entry within this directory. The target must not exist."""
        source_path = self._location.suffix(f"/{source}")
        target_path = self._location.suffix(f"/{target}")
        if self._files.exists(target_path) or not self._files.rename(
            source_path, target_path
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def mark(self, marker: str) -> None:
        self._files.createNewFile(self._location.suffix(f"/{marker}"))

    def is_marked(self, marker: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{marker}"))


class ManagedDirectory(Folder):
    """A newly created, uniquely named directory. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/perplake-{uuid.uuid4().hex}")
        self.create()

    def unmark(self, marker: str) -> None:
        self._files.delete(self._location.suffix(f"/{marker}"), False)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)


class ScratchSpace(ManagedDirectory):
    """Working space under ``spark.checkpoint.dir``, which outlives the loss of any executor.

    It is removed at the end of a ``with`` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, _get_checkpoint_root(spark))
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, so it is computed only once."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).options(**self.parquet_options()).parquet(
            path
        )
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by saving it to Parquet, for reused or iterative results."""
    return ScratchSpace(df.sparkSession).save(df)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in shared scratch space."""
    return f"{ScratchSpace(spark).path}/{name}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="perplake-"))
    return sc.getCheckpointDir()
