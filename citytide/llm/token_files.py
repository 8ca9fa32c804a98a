"""Store token ids as compressed bit or byte planes, with an index for random access.

The ids of all documents are concatenated into one stream and split into fixed-size chunks. Each chunk is
transposed into planes holding the same bit or byte of every id, and each plane is compressed separately with
Zstandard. High-order planes are nearly constant and compress to almost nothing. The folder layout is:

``shards/<name>.planes``
    The compressed planes of each chunk, least significant first. All-zero high-order planes are omitted.
``shards/<name>.chunks.parquet``
    The chunk index: each chunk's byte ``offset``, its ``n_ids`` and its ``plane_bytes``.
``shards/<name>.documents.parquet``
    The ``doc_id`` and ``n_tokens`` of the shard's documents, in order.
``manifest.parquet``
    One row per shard, with its starting offset in the id stream. Only shards listed here are read. Every task
    attempt writes to unique file names, so orphaned files from a lost executor are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citytide.llm.documents import text_or_empty
from citytide.llm.tasks import resolve_file_system, configure_executors
from citytide.llm.word_encoder import TOKEN_ID_DTYPE, WordEncoder
from citytide.operators.sizing import default_task_count
from citytide.session import releasing_shuffles
from citytide.storage import Folder, materialize

_MANIFEST_FILE = "manifest.parquet"
_SHARD_INT_FIELDS = (
    "task",
    "part",
    "first_doc_id",
    "last_doc_id",
    "n_documents",
    "n_ids",
    "chunk_ids",
    "plane_bits",
)
_SHARD_SCHEMA = pa.schema(
    [("name", pa.string()), *((name, pa.int64()) for name in _SHARD_INT_FIELDS)]
)
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_IDS_PER_BATCH = 2**20


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose ids into as many 1-bit or 8-bit planes as the largest id requires."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = [(ids >> shift).astype(np.uint8) for shift in shifts]
    return [
        (np.packbits(plane & 1) if plane_bits == 1 else plane).tobytes()
        for plane in planes
    ]


def from_planes(planes: list[bytes], count: int, plane_bits: int) -> np.ndarray:
    ids = np.zeros(count, TOKEN_ID_DTYPE)
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        ids |= (
            np.unpackbits(values, count=count) if plane_bits == 1 else values
        ).astype(TOKEN_ID_DTYPE) << (plane_index * plane_bits)
    return ids


class _ShardWriter:
    """Writes documents to one shard, buffering less than one chunk of ids between documents."""

    def __init__(
        self, folder: str, task: int, part: int, chunk_ids: int, plane_bits: int
    ):
        name = f"{task:05d}-{part:03d}-{uuid.uuid4().hex}"
        self._entry = {
            "name": name,
            "task": task,
            "part": part,
            "chunk_ids": chunk_ids,
            "plane_bits": plane_bits,
        }
        self._files, self._path = resolve_file_system(f"{folder}/shards/{name}")
        self._stream = self._files.open_output_stream(f"{self._path}.planes")
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._chunk_bytes = chunk_ids * TOKEN_ID_DTYPE.itemsize
        self._plane_bits = plane_bits
        self._pending = bytearray()
        self._chunks = []
        self._doc_ids = []
        self._lengths = []
        self.n_ids = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._doc_ids.append(doc_id)
        self._lengths.append(len(ids) // TOKEN_ID_DTYPE.itemsize)
        self.n_ids += self._lengths[-1]
        self._pending += ids
        while len(self._pending) >= self._chunk_bytes:
            self._write_chunk()

    def _write_chunk(self) -> None:
        ids = np.frombuffer(self._pending[: self._chunk_bytes], TOKEN_ID_DTYPE)
        del self._pending[: self._chunk_bytes]
        planes = [
            self._compressor.compress(plane)
            for plane in to_planes(ids, self._plane_bits)
        ]
        self._chunks.append(
            {
                "offset": self._stream.tell(),
                "n_ids": len(ids),
                "plane_bytes": list(map(len, planes)),
            }
        )
        self._stream.write(b"".join(planes))

    def finish(self) -> pa.RecordBatch:
        """Flush the last chunk, write both indexes, and return the shard's manifest row."""
        if self._pending:
            self._write_chunk()
        self._stream.close()
        documents = pa.table(
            {"doc_id": pa.array(self._doc_ids, pa.int64()), "n_tokens": self._lengths}
        )
        pq.write_table(
            documents, f"{self._path}.documents.parquet", filesystem=self._files
        )
        pq.write_table(
            pa.Table.from_pylist(self._chunks),
            f"{self._path}.chunks.parquet",
            filesystem=self._files,
        )
        doc_id_bounds = pc.min_max(documents["doc_id"]).as_py()
        counts = {"n_documents": len(documents), "n_ids": self.n_ids}
        row = {
            **self._entry,
            **counts,
            "first_doc_id": doc_id_bounds["min"],
            "last_doc_id": doc_id_bounds["max"],
        }
        return pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    chunk_ids: int = 2**16,
    plane_bits: int = 8,
    shard_ids: int = 2**26,
) -> None:
    """Encode each ``text`` with a ``tokenizers`` file, append ``end_id``, and write the ids in ``doc_id`` order.

    ``folder`` must be shared by all executors and must not already contain token files. A shard is closed after
    the document that brings it to ``shard_ids`` ids; a document may span any number of chunks. A null or empty
    text encodes to ``end_id`` alone. Every row is written, including duplicates: a null ``doc_id`` sorts last,
    and ties are broken by text hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError(
            "planes are 1 or 8 bits wide, and a chunk holds at least one id"
        )
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.has(_MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds token files")
    configure_executors(spark)
    (target / "shards").create()
    folder_uri = target.uri
    broadcast_encoder = spark.sparkContext.broadcast(
        WordEncoder(tokenizer_path, end_id)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        part = 0
        encode = broadcast_encoder.value
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                writer = writer or _ShardWriter(
                    folder_uri,
                    TaskContext.get().partitionId(),
                    part,
                    chunk_ids,
                    plane_bits,
                )
                writer.add(doc_id, ids)
                if writer.n_ids >= shard_ids:
                    yield writer.finish()
                    writer, part = None, part + 1
        if writer:
            yield writer.finish()

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    # Exact duplicates can go in any order, so the input partition id acts as a salt that spreads a hot key across ranges.
    tiebreakers = {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    sort_keys = F.asc_nulls_last("doc_id"), *tiebreakers
    sorted_texts = (
        texts.withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with releasing_shuffles(spark):
        shards = materialize(
            sorted_texts.mapInArrow(write_partition, from_arrow_schema(_SHARD_SCHEMA)),
            "shards",
        )
    # The unpartitioned window is safe: it covers one small row per shard, not the documents.
    start_offset = F.sum("n_ids").over(Window.orderBy("task", "part")) - F.col("n_ids")
    shards.withColumn("start", start_offset).write.parquet(
        (target / _MANIFEST_FILE).path
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    ``start`` is the document's offset in the id stream. ``doc_ids`` is an optional inclusive range; shards and
    chunks outside it are pruned.
    """
    configure_executors(spark)
    source = Folder(spark, folder)
    folder_uri = source.uri
    shards = spark.read.parquet((source / _MANIFEST_FILE).path)
    if doc_ids:
        shards = shards.where(
            (F.col("last_doc_id") >= doc_ids[0]) & (F.col("first_doc_id") <= doc_ids[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder_uri, shard, doc_ids)

    return shards.repartition(default_task_count(shards), "name").mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _read_shard(
    folder: str, shard: dict, doc_ids: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_file_system(f"{folder}/shards/{shard['name']}")
    chunks = (
        pq.ParquetFile(f"{path}.chunks.parquet", filesystem=file_system)
        .read()
        .to_pylist()
    )
    documents = (
        pq.ParquetFile(f"{path}.documents.parquet", filesystem=file_system)
        .read()
        .to_pydict()
    )
    decompressor = zstandard.ZstdDecompressor()
    chunk_size = shard["chunk_ids"]
    with file_system.open_input_file(f"{path}.planes") as stream:

        @lru_cache(maxsize=1)
        def read_chunk(index: int) -> np.ndarray:
            stream.seek(chunks[index]["offset"])
            planes = [
                decompressor.decompress(stream.read(length))
                for length in chunks[index]["plane_bytes"]
            ]
            return from_planes(planes, chunks[index]["n_ids"], shard["plane_bits"])

        rows, n_buffered_ids, end = [], 0, 0
        for doc_id, n_tokens in zip(documents["doc_id"], documents["n_tokens"]):
            start, end = end, end + n_tokens
            if doc_ids and (doc_id is None or not doc_ids[0] <= doc_id <= doc_ids[1]):
                continue
            chunk_indices = range(start // chunk_size, (end - 1) // chunk_size + 1)
            ids = b"".join(
                read_chunk(i)[
                    max(start - i * chunk_size, 0) : end - i * chunk_size
                ].tobytes()
                for i in chunk_indices
            )
            rows.append(
                {
                    "doc_id": doc_id,
                    "start": shard["start"] + start,
                    "n_tokens": n_tokens,
                    "ids": ids,
                }
            )
            n_buffered_ids += n_tokens
            if n_buffered_ids >= _IDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)
                rows, n_buffered_ids = [], 0
        yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)
