"""A Python data source that provides the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

The reader packs whole files into partitions. Filters on header columns are pushed down: each record's headers
are parsed first, and its block is read only if the record matches and the schema includes ``payload``.
Files are not splittable, because a payload may itself look like a record; the writer keeps files small instead.

Spark reuses one reader per ``load``, so filters pushed down by one query would leak into other queries on the same
DataFrame. Pushdown is therefore opt-in through the ``pushFilters`` option, and the caller must guarantee that the
filters never change. ``warc.read_warc`` provides that guarantee.

Other options: ``maxPartitionBytes`` and ``verifyDigests`` for reading, ``maxFileBytes`` and ``compress`` for writing.
"""

from __future__ import annotations

import io
import operator
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citytide.llm.tasks import resolve_file_system
from citytide.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    payload_digest,
    extract_payload,
    read_records,
)

# Column aliases for standard headers. Other string columns map to headers by name, e.g. ``warc_ip_address``.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_OTHER_COLUMNS = {
    "content_length": "long",
    "file": "string",
    "headers": "map<string, string>",
    "payload": "binary",
}
RECORD_COLUMNS = (*HEADER_COLUMNS, *_OTHER_COLUMNS)

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_DEFAULT_BYTES = 128 * 2**20
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 4096
_BUFFER_BYTES = 2**20


def build_schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(
        f"`{name}` {_OTHER_COLUMNS.get(name, 'string')}" for name in columns
    )


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return build_schema_ddl(RECORD_COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        max_partition_bytes = int(self.options.get("maxPartitionBytes", _DEFAULT_BYTES))
        verify_digests = self._flag("verifyDigests", False)
        push_filters = self._flag("pushFilters", False)
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            max_partition_bytes,
            verify_digests,
            push_filters,
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to: write with mode 'append'"
            )
        max_file_bytes = int(self.options.get("maxFileBytes", _DEFAULT_BYTES))
        return WarcWriter(
            self.options["path"], max_file_bytes, self._flag("compress", True)
        )

    def _flag(self, name: str, default: bool) -> bool:
        return str(self.options.get(name, default)).lower() == "true"


@dataclass
class WarcReader(ds.DataSourceReader):
    location: str
    schema: pa.Schema
    partition_bytes: int = _DEFAULT_BYTES
    verify: bool = False
    takes_filters: bool = False
    filters: list[ds.Filter] = field(default_factory=list)

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        if not self.takes_filters:
            return filters
        self.filters = [
            condition for condition in filters if _is_supported_filter(condition)
        ]
        return [
            condition for condition in filters if not _is_supported_filter(condition)
        ]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack files into partitions, largest first so that large files do not become stragglers."""
        file_groups, remaining_bytes = [], 0
        for archive in sorted(
            self._archives(), key=lambda entry: (-entry.size, entry.path)
        ):
            if not file_groups or archive.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = self.partition_bytes
            file_groups[-1].append(archive.path)
            remaining_bytes -= archive.size
        return [ds.InputPartition(paths) for paths in file_groups or [[]]]

    def _archives(self) -> list[fs.FileInfo]:
        file_system, path = resolve_file_system(self.location)
        if (root := file_system.get_file_info(path)).is_file:
            return [root]
        entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            entry
            for entry in entries
            if entry.is_file and entry.path.endswith((".warc", ".warc.gz"))
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        file_system, _ = resolve_file_system(self.location)
        include_payload = "payload" in self.schema.names
        header_by_column = {
            column: _column_to_header(column)
            for column in self.schema.names
            if column not in _OTHER_COLUMNS
        }
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as stream:
            for headers, read_block in read_records(stream):
                row = {
                    column: headers.get(name)
                    for column, name in header_by_column.items()
                }
                row.update(
                    content_length=int(headers["content-length"]),
                    file=path,
                    headers=headers,
                )
                if not all(
                    _evaluate_filter(condition, row) for condition in self.filters
                ):
                    continue
                if include_payload:
                    row["payload"] = extract_payload(headers, read_block())
                    if self.verify:
                        _check_digest(headers, row["payload"], path)
                yield row


def _column_to_header(column: str) -> str:
    return HEADER_COLUMNS.get(column, column.lower().replace("_", "-"))


def _check_digest(headers: dict[str, str], payload: bytes, path: str) -> None:
    expected_digest = headers.get("warc-payload-digest", "")
    if (
        headers.get("warc-type") != "revisit"
        and expected_digest.startswith("sha1:")
        and expected_digest != payload_digest(payload)
    ):
        raise CorruptArchiveError(
            f"the payload of {headers.get('warc-record-id')} in {path} does not match its digest"
        )


def _is_supported_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_supported_filter(condition.child)
    is_supported_type = isinstance(
        condition, (*_COMPARISONS, ds.In, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    )
    return is_supported_type and condition.attribute[0] not in ("headers", "payload")


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None:
        return None
    if isinstance(condition, ds.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Writes one record per row from the ``headers`` map column and the ``block`` binary column.

    Each task attempt writes to unique temporary files that readers ignore. Only files from committed attempts
    are renamed to their final names, so retried or speculative tasks do not produce duplicate records.
    """

    location: str
    file_bytes: int = _DEFAULT_BYTES
    compress: bool = True

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, folder = resolve_file_system(self.location)
        file_system.create_dir(folder)
        records = (
            encode_record(dict(headers), block or b"", self.compress)
            for batch in iterator
            for headers, block in zip(
                _iter_map_entries(batch["headers"]), batch["block"].to_pylist()
            )
        )
        paths = []
        for record in records:
            paths.append(f"{folder}/{uuid.uuid4().hex}.warc{'.gz' * self.compress}")
            with file_system.open_output_stream(
                f"{paths[-1]}.open", buffer_size=_BUFFER_BYTES
            ) as stream:
                bytes_written = stream.write(record)
                while bytes_written < self.file_bytes and (
                    next_record := next(records, None)
                ):
                    bytes_written += stream.write(next_record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        file_system, folder = resolve_file_system(self.location)
        file_system.create_dir(folder)
        for message in filter(None, messages):
            for path in message.paths:
                file_system.move(f"{path}.open", path)


def _iter_map_entries(maps: pa.MapArray) -> Iterator[list[tuple[str, str | None]]]:
    """Iterate over each map's entries. Converting keys and values in bulk is many times faster than per map."""
    entries = list(zip(maps.keys.to_pylist(), maps.items.to_pylist()))
    offsets = maps.offsets.to_pylist()
    return (entries[start:end] for start, end in zip(offsets, offsets[1:]))
