"""Single-writer upserts into a partitioned directory of plain data files."""

import secrets
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from perplake.folders import Folder, ManagedDirectory, ScratchSpace, materialize
from perplake.functions.times import utc_year
from perplake.operators.frames import create_empty_df
from perplake.operators.latest import upsert
from perplake.session import (
    apply_defaults,
    file_task_count,
    task_count,
    run_in_parallel,
)
from perplake.sources.catalog import add_partitions, create_external_table
from perplake.sources.files import list_partition_files, list_partition_values
from perplake.sources.small_files import read_files, write_files

# Large enough for one year of one series at the shortest period.
ROWS_PER_FILE = 250_000

_CHANGE = "_change"
_READY = "_READY"
_RECOVERED = "_RECOVERED"
_WHOLE_GROUPS = "_WHOLE_GROUPS"


class KeyedTable:
    """A table with one row per key, whose write cost scales with the incoming data.

    Only the affected partitions are listed. Rows after a partition's latest timestamp are appended
    as a new file. A partition is rewritten only if incoming rows overlap it and change its data.

    Overwrites are not atomic: a crash during the commit can leave a partition missing.
    New data is therefore staged first, and the next writer completes any staged overwrite that was
    interrupted. Input DataFrames are evaluated several times, so they should be cheap to recompute.

    Args:
        schema: The table schema as a DDL string.
        key: The primary key columns, also used to sort rows within a file.
        groups: The partition columns that identify a *group* of rows, such as a series. Each is a
            non-null string derived from the key.
        time: The key's time column. Without one, all incoming rows are treated as overlapping.
        yearly: Whether to further partition each group by the ``year`` of the time column.
        version: Columns that decide whether a stored row takes precedence over an incoming row
            with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        groups: Mapping[str, Column],
        *,
        time: str | None = None,
        yearly: bool = False,
        version: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self.columns = self._schema.names
        self.key = key
        self.groups = dict(groups)
        self.time = time
        self.version = version
        self.file_format = file_format
        self._levels = self.groups | ({"year": utc_year(time)} if yearly else {})
        derived_fields = [
            f"{name} string" for name in groups if name not in self.columns
        ]
        self._file_schema = ", ".join([schema, *derived_fields, *["year int"] * yearly])
        self._staging = self.folder.child("_staging")
        self._published = self.folder.child("_published")

    def read(self) -> DataFrame:
        """Read all rows. A missing directory reads as an empty table; other errors are raised."""
        return self._scan([""] if self.folder.exists() else []).select(*self.columns)

    def read_through(self, *columns: str, **partition_filters: str) -> DataFrame:
        """Scan all Parquet files, or only those matching ``partition_filters``.

        Filters apply to the partition columns that directly follow the top-level one. Per-file
        overhead is much lower than in ``read``, but there is no predicate pushdown or automatic
        column pruning. Pass ``columns`` to read only those columns.
        """
        if not self.folder.exists():
            return self.read().select(*columns or self.columns)
        groups_df = self._top_groups().withColumns(
            {name: lit(value) for name, value in partition_filters.items()}
        )
        schema = StructType([self._schema[name] for name in columns or self.columns])
        return read_files(
            materialize(self._listed(groups_df)), self.folder.path, schema
        )

    def read_groups(self, groups_df: DataFrame) -> DataFrame:
        """List and read only the groups matching the leading partition columns in ``groups_df``."""
        return self._read_files(
            self.with_files(groups_df.distinct()).select("files").toArrow()
        )

    def read_since(
        self, groups_df: DataFrame, *, with_previous: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Return each group's rows from its ``since`` onward, and the groups that are corrupt.

        Whole files are read, so older rows may be included. With ``with_previous``, each group's
        last row before ``since`` is always included.
        """
        previous_time_sql = "array_max(filter(files.last_time, time -> time < since))"
        start_sql = (
            f"coalesce({previous_time_sql}, since)" if with_previous else "since"
        )
        pruned_files_sql = f"filter(files, file -> file.last_time >= {start_sql})"
        listing_df = self.with_files(groups_df).withColumn(
            "files", expr(pruned_files_sql)
        )
        listing = listing_df.select(*self.groups, "files", "problem").toArrow()
        files_df = self._frame(listing.select(["files"])).select(inline("files"))
        return read_files(files_df, self.folder.path, self._schema), self._damaged(
            listing
        )

    def with_files(
        self, groups_df: DataFrame, verify_from: Column | None = None
    ) -> DataFrame:
        """Add the ``files`` under each row's partition prefix, and a ``problem`` if any is corrupt."""
        partition_cols = [col for col in self.groups if col in groups_df.columns]
        files = list_partition_files(
            self.folder.path, partition_cols, self.time, lit(verify_from)
        )
        listing_df = self._shared_out(groups_df, partition_cols).withColumn(
            "files", files
        )
        return listing_df.withColumn("problem", array_min("files.problem"))

    def replace(self, rows: DataFrame) -> None:
        """Fully overwrite each group present in ``rows``.

        A group's files for years that have no new rows are moved to ``_retired``.
        """
        rows = rows.withColumns(self._levels)
        if not self.folder.exists():
            self._save(rows, "append")
            return
        self.recover()
        self._stage_and_publish(rows, _WHOLE_GROUPS)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows with unique keys. Raise ``OSError`` if a target group has a corrupt file."""
        if corrupt_group := self.upsert_where_sound(rows).first():
            raise OSError(corrupt_group.problem)

    def upsert_where_sound(self, rows: DataFrame) -> DataFrame:
        """Like ``upsert``, but skip corrupt groups and return them with their ``problem``."""
        if not self.folder.exists():
            self.replace(rows)
            fields = [f"{name} string" for name in (*self.groups, "problem")]
            return create_empty_df(self.spark, ", ".join(fields))
        rows = rows.withColumns(self._levels)
        self.recover()
        plan = self._plan(rows)
        valid_partitions = plan.filter(pc.field("problem").is_null())
        overlapping = valid_partitions.filter(pc.field("reached").is_valid())
        non_appendable = plan.filter(
            pc.field("problem").is_valid() | pc.field("reached").is_valid()
        )

        def append() -> None:
            if len(non_appendable) < len(plan):
                self._save(self._join(rows, non_appendable, "left_anti"), "append")

        def merge() -> None:
            if len(overlapping):
                if self.file_format == "parquet":
                    existing_df = self._rows_of(
                        self._frame(pa.table({"folder": overlapping["reached"]}))
                    )
                else:
                    existing_df = self._scan(overlapping["reached"].to_pylist())
                incoming_df = self._join(rows, overlapping, "left_semi")
                self._stage_and_publish(self._merged(existing_df, incoming_df))

        run_in_parallel(self.spark, append, merge)
        if self._published.exists():
            self._register(self._frame(valid_partitions))
        return self._damaged(plan)

    def compact(self) -> None:
        """Compact partitions that have more files than necessary, skipping corrupt ones."""
        self.recover()
        files_df = self.with_files(self._top_groups()).select(inline("files"))
        is_fragmented = count("*") > ceil(F.sum("rows") / ROWS_PER_FILE)
        should_compact = is_fragmented & (count("problem") == 0)
        file_names = collect_list("name").alias("names")
        partitions_df = (
            files_df.groupBy("folder")
            .agg(should_compact.alias("due"), file_names)
            .filter("due")
        )
        with ScratchSpace(self.spark) as scratch:
            to_compact_df = scratch.save(
                partitions_df.select("folder", explode("names").alias("name"))
            )
            if not to_compact_df.isEmpty():
                self._stage_and_publish(self._rows_of(to_compact_df))

    def recover(self) -> None:
        """Complete any overwrite that a previous writer staged but did not finish."""
        for name in self._staging.subfolders():
            staging_dir = self._staging.child(name)
            if staging_dir.is_marked(_READY) and not staging_dir.is_marked(_RECOVERED):
                self._publish(staging_dir)
                staging_dir.mark(_RECOVERED)

    def declare(self, name: str) -> None:
        """Register this table in the catalog. Later writes register their own partitions."""
        self._published.child(name).create()
        create_external_table(
            self.spark, name, self.folder.path, self._file_schema, list(self._levels)
        )

    def _top_groups(self) -> DataFrame:
        top_level_col = next(iter(self.groups))
        values = pa.array(
            list_partition_values(self.folder.path, top_level_col), pa.string()
        )
        return self._frame(pa.table({top_level_col: values}))

    def _shared_out(
        self, groups_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        # These rows are tiny but slow to process, so Spark must not coalesce partitions by size.
        return groups_df.repartition(
            file_task_count(self.spark), xxhash64(*partition_cols)
        )

    def _listed(self, partitions_df: DataFrame) -> DataFrame:
        """List the ``folder`` and ``name`` of each file under the given partition prefixes."""
        partition_cols = [col for col in self._levels if col in partitions_df.columns]
        values_df = partitions_df.select(
            *[F.col(col).cast("string") for col in partition_cols]
        )
        files = list_partition_files(
            self.folder.path, partition_cols, None, lit(None)
        ).alias("files")
        listing_df = self._shared_out(values_df, partition_cols).select(files)
        return listing_df.select(inline("files")).select("folder", "name")

    def _rows_of(self, listing_df: DataFrame) -> DataFrame:
        return read_files(
            listing_df, self.folder.path, StructType.fromDDL(self._file_schema)
        )

    def _plan(self, rows: DataFrame) -> pa.Table:
        """Return the target partitions, flagging overlap (``reached``) and corruption (``problem``).

        Each group's files are inspected once, regardless of how many years the rows span.
        """
        first_time = F.min(self.time) if self.time else F.min(lit(None).cast("bigint"))
        partitions_df = rows.groupBy(*self._levels).agg(first_time.alias("first_time"))

        def overlaps_incoming(file: Column) -> Column:
            overlaps = coalesce(file["last_time"] >= F.col("first_time"), lit(True))
            if "year" in self._levels:
                return overlaps & _is_in_year(file, F.col("year"))
            return overlaps

        overlapping_folder = array_min(
            F.filter("files", overlaps_incoming)["folder"]
        ).alias("reached")
        if "year" in self._levels:
            years = collect_list(struct("year", "first_time")).alias("years")
            groups_df = partitions_df.groupBy(*self.groups).agg(years)
            group_files_df = self.with_files(groups_df, array_min("years.first_time"))
            listing_df = group_files_df.select("*", inline("years"))
        else:
            listing_df = self.with_files(partitions_df, F.col("first_time"))
        return listing_df.select(*self._levels, overlapping_folder, "problem").toArrow()

    def _merged(self, existing_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Return the merged rows of every partition that changes, using a single shuffle."""
        merged_df = upsert(
            existing_df,
            rows,
            self._order(),
            version=self.version,
            change=_CHANGE,
            by=list(self._levels),
        )
        change_count = count(_CHANGE).over(Window.partitionBy(*self._levels))
        return (
            merged_df.withColumn(_CHANGE, change_count)
            .filter(F.col(_CHANGE) > 0)
            .drop(_CHANGE)
        )

    def _stage_and_publish(self, rows: DataFrame, *markers: str) -> None:
        staging_dir = ManagedDirectory(self.spark, self._staging.path)
        rows.write.parquet(f"{staging_dir.path}/rows")
        for marker in (*markers, _READY):
            staging_dir.mark(marker)
        self._publish(staging_dir)
        # Remove the marker first so a partially deleted directory is never treated as complete.
        staging_dir.unmark(_READY)
        staging_dir.remove()

    def _publish(self, staging_dir: Folder) -> None:
        staged_df = self.spark.read.schema(self._file_schema).parquet(
            f"{staging_dir.path}/rows"
        )
        if staged_df.isEmpty():
            return
        self._save(staged_df, "overwrite")
        if "year" in self._levels and staging_dir.is_marked(_WHOLE_GROUPS):
            self._retire_other_years(staged_df)
        self._register(staged_df)

    def _retire_other_years(self, rows: DataFrame) -> None:
        groups_df = rows.groupBy(*self.groups).agg(collect_set("year").alias("years"))
        files = list_partition_files(
            self.folder.path, list(self.groups), None, lit(None)
        )
        listing_df = self._shared_out(groups_df, list(self.groups)).withColumn(
            "files", files
        )
        files_df = listing_df.select("years", explode("files").alias("file"))
        stale_df = files_df.filter(
            ~exists("years", lambda year: _is_in_year(F.col("file"), year))
        )
        for folder, name in stale_df.select("file.folder", "file.name").collect():
            archive_dir = f"_retired/{quote(folder, safe='')}"
            self.folder.child(archive_dir).create()
            self.folder.move(f"{folder}/{name}", f"{archive_dir}/{name}")

    def _register(self, rows: DataFrame) -> None:
        for name in filter(
            self.spark.catalog.tableExists, self._published.subfolders()
        ):
            add_partitions(
                self.spark, name, rows.select(*self._levels).distinct().collect()
            )

    def _save(self, rows: DataFrame, mode: str) -> None:
        if self.file_format == "parquet":
            self.folder.create()
            write_args = (self.folder.path, list(self._levels), self.key, ROWS_PER_FILE)
            skipped_partitions = write_files(
                rows, *write_args, replacing=mode == "overwrite"
            )
            if not len(skipped_partitions):
                return
            # Fall back to Spark's writer to overwrite files written by another run.
            rows = self._join(
                rows.fillna("", subset=list(self.groups)),
                skipped_partitions,
                "left_semi",
            )
        options = {
            "partitionOverwriteMode": "dynamic",
            "ignoreNullFields": "false",
            "maxRecordsPerFile": ROWS_PER_FILE,
            # With the default of 0, Hadoop would also commit the finished tasks of a killed append.
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30),
        }
        if self.file_format == "parquet":
            options |= self.folder.parquet_options()
        partitioned_df = rows.repartition(task_count(self.spark), *self._levels)
        writer = partitioned_df.sortWithinPartitions(*self._order()).write
        writer.save(
            self.folder.path, self.file_format, mode, list(self._levels), **options
        )

    def _order(self) -> list[str]:
        return list(dict.fromkeys([*self._levels, *self.key]))

    def _scan(self, relative_paths: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.folder.path}/{relative_path}" for relative_path in relative_paths
        ]
        if not paths:
            return create_empty_df(self.spark, self._file_schema)
        apply_defaults(self.spark)
        reader = self.spark.read.schema(self._file_schema)
        df = reader.load(
            paths, self.file_format, basePath=self.folder.path, mode="FAILFAST"
        )
        # Spark reads an empty partition value back as null.
        return df.fillna("", subset=list(self.groups))

    def _read_files(self, listing: pa.Table) -> DataFrame:
        files = pc.list_flatten(listing["files"]).to_pylist()
        return self._scan(f"{file['folder']}/{file['name']}" for file in files).select(
            *self.columns
        )

    def _join(self, rows: DataFrame, partitions: pa.Table, how: str) -> DataFrame:
        partition_cols = list(self._levels)
        return rows.join(
            self._frame(partitions.select(partition_cols)), partition_cols, how
        )

    def _damaged(self, listing: pa.Table) -> DataFrame:
        return self._frame(listing.select([*self.groups, "problem"]).drop_null())

    def _frame(self, table: pa.Table) -> DataFrame:
        # Combine chunks because Spark would stop reading at the first empty one.
        combined = table.combine_chunks() if len(table) else table.schema.empty_table()
        return self.spark.createDataFrame(combined)


def _is_in_year(file: Column, year: Column) -> Column:
    return file["folder"].endswith(concat(lit("/year="), year))
