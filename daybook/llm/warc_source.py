"""The ``warc`` data source: web archives as a table, with header predicates pushed down.

A record is read in three steps: its WARC head, its HTTP head and its payload. A step is taken
only if the query has a column from it or a later one, and the predicates so far hold.
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.warc_records import (
    RECORD_END,
    ArchiveStream,
    pack_record,
    parse_headers,
    decode_chunked,
)
from daybook.tasks import resolve_filesystem, register_module_by_value

register_module_by_value(__name__)

# Columns by the header that they come from, with their types.
_WARC_COLUMNS = {
    "record_type": ("warc-type", "string"),
    "record_id": ("warc-record-id", "string"),
    "date": ("warc-date", "string"),
    "url": ("warc-target-uri", "string"),
    "block_bytes": ("content-length", "long"),
    "payload_digest": ("warc-payload-digest", "string"),
    "refers_to_record": ("warc-refers-to", "string"),
    "page_id": ("page-id", "long"),
    "refers_to_page": ("refers-to-page-id", "long"),
    "file": (":file", "string"),
}
_HTTP_COLUMNS = {
    "http_status": (":status", "long"),
    "content_type": ("content-type", "string"),
    "content_length": ("content-length", "long"),
}
COLUMNS = {name: kind for name, (_, kind) in (_WARC_COLUMNS | _HTTP_COLUMNS).items()}
COLUMNS["payload"] = "binary"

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
_PUSHDOWN_FILTERS = (*_COMPARISONS, ds.EqualNullSafe, ds.In, ds.IsNull, ds.IsNotNull)
_BATCH_BYTES, _ROW_BYTES = 4 << 20, 512
_MAX_HEADER_BYTES = 1 << 26


class WarcDataSource(ds.DataSource):
    """Reads the archives at or below ``path``, and appends archives to the folder ``path``.

    Reading takes any of ``COLUMNS`` as its schema. Its options are ``partitionBytes``, up to which
    files share a task, and ``skipDamaged``, which ends a file at damage instead of failing.
    Writing takes the columns ``headers`` (a map) and ``block``. Its options are ``fileBytes``,
    after which a new file is begun, and the gzip ``level``, with 0 for plain files.

    Read through ``warc.read_warc``, whose result is safe to query more than once.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are never overwritten; use the mode 'append'")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        if unknown := set(schema.names) - COLUMNS.keys():
            raise ValueError(f"Archives have no columns {sorted(unknown)}")
        self._schema = to_arrow_schema(schema)
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._skip_damaged = options.get("skipDamaged", "false").lower() == "true"
        self._warc_step = _HeaderScan(_WARC_COLUMNS, schema.names)
        self._http_step = _HeaderScan(_HTTP_COLUMNS, schema.names)
        self._wants_payload = "payload" in schema.names

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        return [
            it
            for it in filters
            if not (self._warc_step.take(it) or self._http_step.take(it))
        ]

    def partitions(self) -> list[ds.InputPartition]:
        """Whole files, largest first. Nothing in an archive safely marks where a record begins."""
        system, path = resolve_filesystem(self._uri)
        top = system.get_file_info(path)
        below = fs.FileSelector(path, recursive=True)
        found = [top] if top.is_file else system.get_file_info(below)
        archives = [
            it for it in found if it is top or it.path.endswith((".warc", ".warc.gz"))
        ]
        groups, room = [[]], self._partition_bytes
        for archive in sorted(
            (it for it in archives if it.is_file), key=lambda it: -it.size
        ):
            if groups[-1] and archive.size > room:
                groups.append([])
                room = self._partition_bytes
            groups[-1].append(archive.path)
            room -= archive.size
        return [ds.InputPartition(paths) for paths in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        system = resolve_filesystem(self._uri)[0]
        pending = []
        size = 0
        for row in (
            row for path in partition.value for row in self._file_rows(system, path)
        ):
            pending.append(row)
            size += _ROW_BYTES + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, self._schema)
                pending, size = [], 0
        if pending:
            yield pa.RecordBatch.from_pylist(pending, self._schema)

    def _file_rows(self, system: fs.FileSystem, path: str) -> Iterator[dict]:
        with system.open_input_file(path) as file:
            archive = ArchiveStream(io.BufferedReader(file, 1 << 20), file.size())
            try:
                while head := archive.read_head(_MAX_HEADER_BYTES):
                    if (
                        head.strip()
                        and (row := self._record(archive, head, path)) is not None
                    ):
                        yield row
            except (EOFError, ValueError, zlib.error) as error:
                if not self._skip_damaged:
                    raise ValueError(f"{path} is damaged: {error}") from error

    def _record(self, archive: ArchiveStream, head: bytes, path: str) -> dict | None:
        """Read or skip the rest of a record. Returns its row if the predicates hold."""
        version, headers = parse_headers(head)
        left = _parse_long(headers.get("content-length"))
        if not version.startswith("WARC/") or left is None or left < 0:
            raise ValueError("A record has no version line or no length")
        row, http = {}, {}
        is_wanted = self._warc_step.passes(headers | {":file": path}, row)
        is_http = headers.get("content-type", "").startswith("application/http")
        if is_wanted and is_http and (self._http_step.columns or self._wants_payload):
            http_head = archive.read_head(left)
            first_line, http = parse_headers(http_head)
            http[":status"], left = first_line.partition(" ")[2][:3], left - len(
                http_head
            )
        is_wanted = is_wanted and self._http_step.passes(http, row)
        if is_wanted and self._wants_payload:
            body, left = archive.read(left), 0
            is_chunked = "chunked" in http.get("transfer-encoding", "").lower()
            row["payload"] = decode_chunked(body) if is_chunked else body
        archive.skip(left + len(RECORD_END))
        return row if is_wanted else None


class _HeaderScan:
    """The columns that one head gives, and the pushed predicates on them."""

    def __init__(self, offered: dict[str, tuple[str, str]], wanted: list[str]):
        self.columns = {name: offered[name] for name in wanted if name in offered}
        self._predicates: list[tuple[ds.Filter, bool]] = []

    def take(self, predicate: ds.Filter) -> bool:
        inner = predicate.child if isinstance(predicate, ds.Not) else predicate
        if isinstance(inner, _PUSHDOWN_FILTERS) and inner.attribute[0] in self.columns:
            self._predicates.append((inner, inner is predicate))
            return True
        return False

    def passes(self, headers: dict[str, str], row: dict) -> bool:
        for name, (header, kind) in self.columns.items():
            text = headers.get(header)
            row[name] = _parse_long(text) if kind == "long" else text
        return all(
            _evaluate_predicate(it, row[it.attribute[0]]) is wanted
            for it, wanted in self._predicates
        )


def _evaluate_predicate(predicate: ds.Filter, value: str | int | None) -> bool | None:
    """The predicate's value by the rules of SQL, in which None stands for unknown."""
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, ds.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _parse_long(text: str | None) -> int | None:
    is_number = (
        text and len(text) <= 20 and text.isascii() and text.removeprefix("-").isdigit()
    )
    return int(text) if is_number and -(1 << 63) <= int(text) < 1 << 63 else None


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Tasks write drafts, and only those of each task's successful attempt become archives."""

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._level = int(options.get("level", 1))
        self._file_bytes = int(options.get("fileBytes", 128 << 20))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        system, folder = resolve_filesystem(self._uri)
        suffix = ".warc.gz" if self._level else ".warc"
        drafts = []
        file = None
        with ExitStack() as open_file:
            for row in (
                row
                for batch in batches
                for row in zip(batch["headers"], batch["block"])
            ):
                if file is None or file.tell() >= self._file_bytes:
                    open_file.close()
                    system.create_dir(folder)
                    drafts.append(f"{folder}/{uuid.uuid4().hex}{suffix}.draft")
                    stream = system.open_output_stream(
                        drafts[-1], None, buffer_size=1 << 20
                    )
                    file = open_file.enter_context(stream)
                headers, block = row
                fields = zip(
                    *(column.to_pylist() for column in headers.values.flatten())
                )
                file.write(pack_record(fields, block.as_py() or b"", self._level))
        return _WarcCommitMessage(drafts)

    def commit(self, messages: Sequence[_WarcCommitMessage]) -> None:
        system, folder = resolve_filesystem(self._uri)
        system.create_dir(folder)
        for draft in (path for message in messages for path in message.paths):
            system.move(draft, draft.removesuffix(".draft"))

    def abort(self, messages: Sequence[_WarcCommitMessage | None]) -> None:
        system, _ = resolve_filesystem(self._uri)
        for draft in (
            path for message in messages if message for path in message.paths
        ):
            system.delete_file(draft)
