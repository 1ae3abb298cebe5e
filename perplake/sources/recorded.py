"""A page source that replays recorded exchange data, for repairs and dry runs."""

import math
import zlib
from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, crc32

from perplake.feeds import SERIES_KEYS
from perplake.sources.files import is_data_file
from perplake.sources.objects import resolve_arrow_filesystem
from perplake.sources.paging import PageRequest, Reply
from perplake.sources.small_files import write_files

# ``record`` is the raw JSON of one record, and ``time_ms`` is the timestamp used to look it up.
RECORD_SCHEMA = (
    "endpoint string, symbol string, period string, time_ms bigint, record string"
)

_RECORDS_PER_SHELF = 512
# Small enough for each file to have a single row group.
_RECORDS_PER_FILE = 8192


class RecordedSource:
    """Page source over records hash-bucketed by series key, so a request reads only one bucket."""

    def __init__(self, uri: str, num_buckets: int):
        self._uri, self._shelves = uri, num_buckets

    @classmethod
    def write(cls, records: DataFrame, uri: str) -> Self:
        """Write ``RECORD_SCHEMA`` rows to a new, fully qualified path and return their source."""
        num_buckets = max(math.ceil(records.count() / _RECORDS_PER_SHELF), 1)
        bucketed_df = records.withColumn(
            "shelf", crc32(concat_ws("", *SERIES_KEYS)) % num_buckets
        )
        write_files(
            bucketed_df, uri, ["shelf"], [*SERIES_KEYS, "time_ms"], _RECORDS_PER_FILE
        )
        return cls(uri, num_buckets)

    def __call__(self, request: PageRequest) -> Reply:
        """Return one page of records, or the entire range if both time bounds are set."""
        records = self._records(request)
        if request.start_time is None:
            records = deque(records, request.page_size)
        elif request.end_time is None:
            records = islice(records, request.page_size)
        return Reply(200, f"[{','.join(records)}]")

    def _records(self, request: PageRequest) -> Iterator[str]:
        series_key = request[: len(SERIES_KEYS)]
        bucket = zlib.crc32("".join(filter(None, series_key)).encode()) % self._shelves
        filesystem, bucket_path = resolve_arrow_filesystem(
            f"{self._uri}/shelf={bucket}"
        )
        entries = filesystem.get_file_info(
            fs.FileSelector(bucket_path, allow_not_found=True)
        )
        paths = [entry.path for entry in entries if is_data_file(entry)]
        # File names differ only by sequence number, so this sorts them numerically.
        for path in sorted(paths, key=lambda path: (len(path), path)):
            with filesystem.open_input_file(path) as source:
                parquet_file = pq.ParquetFile(source, pre_buffer=False)
                if _may_overlap_request(parquet_file, request):
                    yield from _matching(parquet_file.read(use_threads=False), request)


def _may_overlap_request(parquet_file: pq.ParquetFile, request: PageRequest) -> bool:
    time_stats = (
        parquet_file.metadata.row_group(0)
        .column(parquet_file.schema.names.index("time_ms"))
        .statistics
    )
    if time_stats is None or not time_stats.has_min_max:
        return True
    is_before_range = (
        request.start_time is not None and time_stats.max < request.start_time
    )
    is_after_range = request.end_time is not None and time_stats.min > request.end_time
    return not (is_before_range or is_after_range)


def _matching(rows: pa.Table, request: PageRequest) -> list[str]:
    conditions = [
        (
            rows[name].is_null()
            if value is None
            else pc.equal(rows[name], pa.scalar(value, pa.string()))
        )
        for name, value in zip(SERIES_KEYS, request[: len(SERIES_KEYS)], strict=True)
    ]
    for compare, bound in (pc.greater_equal, request.start_time), (
        pc.less_equal,
        request.end_time,
    ):
        if bound is not None:
            conditions.append(compare(rows["time_ms"], pa.scalar(bound, pa.int64())))
    return rows["record"].filter(reduce(pc.and_, conditions)).to_pylist()
