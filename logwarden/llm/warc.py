"""WARC archives as a Spark data source, and archiving web pages without storing copies twice.

Records are written uncompressed, with each payload gzip-encoded inside its HTTP message.
Headers can thus be read without their payloads: a reader parses the headers of a
record, applies the pushed-down filters to them, and seeks past payloads that nobody
asked for. Files hold a bounded number of bytes and are read as one partition each.

Archives of other tools are read too: a folder without the list below may hold ``.warc`` and
``.warc.gz`` files, header names in any case, and records that are no HTTP message. Their
digests keep their algorithm unless it is SHA-256, and ``payload_bytes`` is null.

A folder's ``committed.json`` lists the files of finished writes. Files left by failed or
repeated tasks are not on it, so they are never read.

Paths may lie in any store that Arrow can open (local, HDFS, S3, ...).
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, "
    "payload_bytes long, refers_to string, payload binary"
)
#: A task starts a new file when the current one holds this many bytes.
MAX_FILE_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_MANIFEST = "committed.json"
#: Column of each header; digests are hexadecimal here and carry their algorithm there.
_HEADERS = {
    "WARC-Record-ID": "record_id",
    "WARC-Type": "record_type",
    "WARC-Target-URI": "target_uri",
    "WARC-Payload-Digest": "payload_digest",
    "WARC-Payload-Length": "payload_bytes",
    "WARC-Refers-To": "refers_to",
}


def _open_store(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _committed(store, root: str) -> list[str] | None:
    """Names of the files of finished writes; None for a folder without a list."""
    from pyarrow import fs

    path = f"{root}/{_MANIFEST}"
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    with store.open_input_stream(path) as stream:
        return json.loads(stream.read())


def format_record(row: dict) -> bytes:
    """One record as it stands in a file. Without a payload the HTTP message has no body."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    body = b""
    if row["payload"] is not None:
        body = gzip.compress(row["payload"], compresslevel=1, mtime=0)
        http += b"Content-Encoding: gzip\r\nContent-Length: %d\r\n" % len(body)
    block = http + b"\r\n" + body
    lines = ["WARC/1.1", "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response"]
    for header, column in _HEADERS.items():
        if (value := row[column]) is not None:
            # controls, spaces and non-ASCII characters would break the header line
            text = quote(str(value), safe="!\"#$%&'()*+,/:;<=>?@[\\]^`{|}~")
            lines.append(f"{header}: {'sha256:' if column == 'payload_digest' else ''}{text}")
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _read_headers(stream) -> dict[str, str] | None:
    """Lower-case header names and their values up to the empty line; None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    headers, name = {}, ""
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:  # continues the value before
            headers[name] += f" {text.strip()}"
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        headers[name] = value.strip()
    return headers


def _joined_chunks(body: bytes) -> bytes:
    """A body sent in chunks, each after a line with its size in hexadecimal; unchanged if it holds none."""
    stream, chunks = io.BytesIO(body), []
    while line := stream.readline():
        try:
            size = int(line.partition(b";")[0], 16)
        except ValueError:  # some tools store the joined body but keep the header
            return b"".join(chunks) if chunks else body
        if size <= 0:
            break
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)


def _http_body(message: bytes) -> bytes:
    """The decoded body of an HTTP message; one in an unknown or broken encoding stays as stored."""
    stream = io.BytesIO(message)
    headers = _read_headers(stream) or {}
    body = stream.read()
    if headers.get("transfer-encoding", "").lower() == "chunked":
        body = _joined_chunks(body)
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            return zlib.decompress(body, wbits=47)  # either format, by its first bytes
        except zlib.error:
            return body
    return body


def read_records(stream, wanted, with_payload: bool) -> Iterator[dict]:
    """Records of one open file whose header columns satisfy ``wanted``."""
    while (headers := _read_headers(stream)) is not None:
        size = int(headers.get("content-length", 0))
        row = {column: headers.get(header.lower()) for header, column in _HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].removeprefix("<").removesuffix(">")
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha256:") or None
        row["payload_bytes"] = None if row["payload_bytes"] is None else int(row["payload_bytes"])
        row["payload"] = None
        if not wanted(row):
            stream.seek(size, io.SEEK_CUR)
            continue
        if with_payload and row["record_type"] != "revisit":
            block = stream.read(size)
            is_http = headers.get("content-type", "").lower().startswith("application/http")
            row["payload"] = _http_body(block) if is_http else block
        else:
            stream.seek(size, io.SEEK_CUR)
        yield row


def _batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, SCHEMA.split(", "))])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row["payload"] or b"")
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


@dataclass
class _ArchiveFile(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    files: list[str] = field(default_factory=list)


class _Reader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self._path, self._with_payload = path, with_payload
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | IsNotNull) and f.attribute != ("payload",):
                self._filters.append(f)
            else:
                yield f

    def _wanted(self, row: dict) -> bool:
        for f in self._filters:
            value = row[f.attribute[0]]
            if value is None or isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
        return True

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        store, root = _open_store(self._path)
        names = _committed(store, root)
        if names is None:
            found = store.get_file_info(fs.FileSelector(root))
            names = sorted(i.base_name for i in found if i.base_name.endswith((".warc", ".warc.gz")))
        return [_ArchiveFile(name) for name in names] or [_ArchiveFile("")]

    def read(self, partition: _ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, root = _open_store(self._path)
        with store.open_input_file(f"{root}/{partition.path}") as file:
            unpacked = gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else file
            stream = io.BufferedReader(unpacked, buffer_size=1 << 16)
            yield from _batches(read_records(stream, self._wanted, self._with_payload))


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, overwrite: bool):
        self._path, self._overwrite = path, overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = _open_store(self._path)
        store.create_dir(root, recursive=True)
        written, out = _Written(), None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > MAX_FILE_BYTES:
                    if out is not None:
                        out.close()
                    written.files.append(f"{uuid.uuid4().hex}.warc")
                    out = store.open_output_stream(f"{root}/{written.files[-1]}", compression=None)
                out.write(format_record(row))
        if out is not None:
            out.close()
        return written

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = _open_store(self._path)
        store.create_dir(root, recursive=True)
        before = [] if self._overwrite else _committed(store, root) or []
        names = before + sorted(name for m in messages if m is not None for name in m.files)
        with store.open_output_stream(f"{root}/{_MANIFEST}", compression=None) as stream:
            stream.write(json.dumps(names).encode())


class WarcDataSource(DataSource):
    """Spark format ``warc``: a folder of archive files with the columns of ``SCHEMA``.

    Option ``payload`` set to ``false`` leaves payloads null and undecoded. Overwriting a
    folder takes its earlier files off the list but does not delete them.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let Spark hand it filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of a folder; filters on header columns are applied before payloads are decoded."""
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archive_pages(pages: DataFrame, path: str, least_shared_bytes: int = 100) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to the folder ``path``.

    Of pages with equal payloads of at least ``least_shared_bytes``, the one with the
    smallest id is stored in full; the others become ``revisit`` records that refer to it.
    A null ``html`` is an empty payload. Rows that repeat the smallest id are stored in
    full each; a row with a null id gets a record without an id, stored in full.
    """
    spark = pages.sparkSession
    register(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256).alias("payload_digest")
    size = F.octet_length(payload).cast("long").alias("payload_bytes")
    digests = pages.select("page_id", digest, size).where(F.col("payload_bytes") >= least_shared_bytes)
    shared = digests.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    records = pages.select("page_id", "url", payload.alias("payload"), digest, size).join(
        shared.where("n > 1").select("payload_digest", "first_id"), "payload_digest", "left"
    )
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))

    def uri(column: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.col(column).cast("string"))

    records.select(
        uri("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        "payload_digest",
        "payload_bytes",
        F.when(revisit, uri("first_id")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def page_of(record: str) -> Column:
    """The page id in a column of record ids written by :func:`archive_pages`."""
    return F.substring_index(record, ":", -1).cast("long")
