"""Read and write a corpus as binary files of Simple-8b encoded token ids.

Each task writes one file with the following little-endian layout:

    words      uint64 each: consecutive blocks of 1,024 ids
    escapes    uint32 each: the ids that were too wide to store inline
    blocks     two int64 per block, plus an end sentinel: offsets of its first word and first escape
    documents  per document: its id (int64), its token count (uint32) and an id validity flag
    footer     the lengths of these four sections (int64), and the 8 bytes of ``_MAGIC``

Each task attempt writes to a unique file name, and Spark commits a ``manifest`` table of the
successful attempts. Readers use the manifest, so orphaned files from lost executors are ignored.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, xxhash64

from perplake.folders import Folder
from perplake.llm.batches import to_binary_array, lengths_to_offsets, slice_batches
from perplake.llm.simple8b import BLOCK_IDS, decode_blocks, encode_blocks
from perplake.llm.tokens import (
    PACKED_ID_DTYPE,
    BatchTransform,
    SharedTokenizer,
    make_tokenize_transform,
    unpack_ids,
)
from perplake.operators.scans import running_sum, scan
from perplake.session import task_count
from perplake.sources.objects import resolve_arrow_filesystem

_MAGIC = b"S8BTOK01"
_FOOTER_FORMAT = "<4q8s"
_WORD_DTYPE = np.dtype("<u8")
_BLOCK_DTYPE = np.dtype([("word", "<i8"), ("escape", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("length", "<u4"), ("has_id", "?")])
_SECTION_DTYPES = (_WORD_DTYPE, PACKED_ID_DTYPE, _BLOCK_DTYPE, _DOCUMENT_DTYPE)
_MANIFEST_SCHEMA = "part long, file string, n_tokens long"
_ID_BATCH_SIZE = 1 << 20


def write_corpus(
    docs: DataFrame,
    path: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them by ascending integer id.

    Null text is treated as empty. Null ids sort first, and ties are broken by a hash of the text.
    Duplicate rows are preserved. Other columns are ignored.
    """
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    # Sort before tokenizing: text is smaller than its token ids, and sorting reads its input twice.
    sorted_texts = texts.orderBy("doc_id", xxhash64("text"))
    write_token_files(
        sorted_texts, path, encode=make_tokenize_transform(tokenizer, end_id)
    )


def write_token_files(
    df: DataFrame,
    path: str,
    *,
    encode: BatchTransform | None = None,
    inline_bits: int = 20,
) -> None:
    """Write ``doc_id`` and packed ``ids`` in DataFrame order. ``path`` must not already exist.

    Args:
        encode: Optional transform that produces the ids from a ``text`` column.
        inline_bits: Maximum bit width stored inline. Wider ids are escaped.
    """
    folder = Folder(df.sparkSession, path)
    if folder.exists():
        raise FileExistsError(folder.path)
    folder.create()
    uri = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        batches = chain([first_batch], batches)
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.s8b"
        fs, base_path = resolve_arrow_filesystem(uri)
        with fs.open_output_stream(f"{base_path}/{file_name}") as stream:
            n_tokens = _write_file(
                stream, encode(batches) if encode else batches, inline_bits
            )
        yield pa.record_batch(
            {"part": [partition_id], "file": [file_name], "n_tokens": [n_tokens]}
        )

    typed_df = df.select(col("doc_id").cast("long"), "text" if encode else "ids")
    typed_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{uri}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and packed ``ids``."""
    uri = Folder(spark, path).path
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
    aggregates = {"end": running_sum("n_tokens")}
    with_offsets = scan(
        manifest, [], ["part"], aggregates, block=shiftright("part", 10)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_arrow_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{base_path}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["end"] - entry["n_tokens"])

    repartitioned = with_offsets.repartition(task_count(spark))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access token file reader that loads only the blocks containing the requested ids."""

    def __init__(self, source: pa.NativeFile):
        body_size = source.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = source.read_at(struct.calcsize(_FOOTER_FORMAT), max(body_size, 0))
        if body_size < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        lengths = struct.unpack(_FOOTER_FORMAT, footer)[:-1]
        starts = lengths_to_offsets(
            np.multiply(lengths, [dtype.itemsize for dtype in _SECTION_DTYPES])
        )
        if starts[-1] != body_size:
            raise ValueError("not a complete token file")
        self._source = source
        self._starts = dict(zip(_SECTION_DTYPES, starts.tolist(), strict=False))
        self._blocks = self._read(_BLOCK_DTYPE, 0, lengths[2])
        self._documents = self._read(_DOCUMENT_DTYPE, 0, lengths[3])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids at positions ``[start, stop)``."""
        start_block = self._blocks[start // BLOCK_IDS]
        end_block = self._blocks[-(-stop // BLOCK_IDS)]
        words = self._read(_WORD_DTYPE, start_block["word"], end_block["word"])
        escapes = self._read(
            PACKED_ID_DTYPE, start_block["escape"], end_block["escape"]
        )
        return decode_blocks(words, escapes)[start % BLOCK_IDS :][: stop - start]

    def documents(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        offsets = lengths_to_offsets(self._documents["length"])
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _ID_BATCH_SIZE, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(self._documents)]):
            entries = self._documents[start:end]
            bounds = offsets[start : end + 1]
            ids = self.ids(bounds[0], bounds[-1]).astype(PACKED_ID_DTYPE, copy=False)
            columns = {
                "doc_id": pa.array(entries["id"].copy(), mask=~entries["has_id"]),
                "start": base_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(ids, bounds - bounds[0]),
            }
            yield pa.record_batch(columns)

    def _read(self, section_dtype: np.dtype, start: int, stop: int) -> np.ndarray:
        byte_offset = self._starts[section_dtype] + int(start) * section_dtype.itemsize
        num_bytes = int(stop - start) * section_dtype.itemsize
        return np.frombuffer(
            self._source.read_at(num_bytes, byte_offset), section_dtype
        )


def _write_file(
    stream: pa.NativeFile, batches: Iterable[pa.RecordBatch], inline_bits: int
) -> int:
    """Stream the encoded words, then write the small sections and footer. Return the token count."""
    documents = []
    escapes = []
    word_counts = []
    escape_counts = []

    def flush(ids: np.ndarray) -> None:
        blocks = encode_blocks(ids, inline_bits)
        stream.write(blocks.words.astype(_WORD_DTYPE).tobytes())
        escapes.append(blocks.escapes)
        word_counts.append(blocks.word_counts)
        escape_counts.append(blocks.escape_counts)

    pending = np.empty(0, PACKED_ID_DTYPE)
    for batch in slice_batches(
        batches, "ids", 2 * _ID_BATCH_SIZE * PACKED_ID_DTYPE.itemsize
    ):
        ids, offsets = unpack_ids(batch["ids"])
        doc_ids = batch["doc_id"]
        fields = [
            np.asarray(doc_ids.fill_null(0)),
            np.diff(offsets),
            np.asarray(doc_ids.is_valid()),
        ]
        documents.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE))
        pending = np.concatenate([pending, ids])
        full_blocks, pending = np.split(
            pending, [len(pending) // BLOCK_IDS * BLOCK_IDS]
        )
        flush(full_blocks)
    flush(pending)

    offsets = [
        lengths_to_offsets(np.concatenate(counts))
        for counts in (word_counts, escape_counts)
    ]
    block_table = np.rec.fromarrays(offsets, _BLOCK_DTYPE)
    tables = [np.concatenate(escapes), block_table, np.concatenate(documents)]
    for table in tables:
        stream.write(table.tobytes())
    stream.write(struct.pack(_FOOTER_FORMAT, offsets[0][-1], *map(len, tables), _MAGIC))
    return int(tables[-1]["length"].sum(dtype=np.int64))
