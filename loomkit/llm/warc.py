"""Web archives: a Spark data source for WARC files, and records for crawled pages.

The source plans partitions of whole files and accepts filters on columns that
a record's headers answer (its type, address, digest and so on). A reader
parses the headers first. Where a filter drops the record or no payload is
asked for, its payload is not decoded: compressed records carry their length in
the gzip header's ``sl`` field, so the reader seeks to the next record.

A payload that was seen before is stored once. Later pages with it become
``revisit`` records, which keep the HTTP headers and refer to the first.
"""

from __future__ import annotations

import hashlib
import posixpath
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from loomkit.context import fresh_folder, read_table, ship_package
from loomkit.llm.common import written

#: ``payload_bytes`` and ``payload_digest`` (SHA-256) describe the full payload, for revisits too.
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST_PREFIX = "sha256:"
PARTITION_BYTES = 128 << 20
#: Payloads below this many bytes are always stored.
LEAST_REVISITED = 100


def render(row: dict, date: str) -> bytes:
    """A record with its HTTP headers; a revisit has no payload behind them."""
    payload = row["payload"] if row["record_type"] != "revisit" else None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Date: {date}"]
    for column, header in HEADERS.items():
        if row[column] is not None:
            value = " ".join(row[column].split())
            lines.append(f"{header}: {DIGEST_PREFIX if column == 'payload_digest' else ''}{value}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {IDENTICAL}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int = 1) -> bytes:
    """``data`` as a gzip member whose header tells the member's length."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    length = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, length & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x04\xff" + struct.pack("<H", len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def member_length(head: bytes) -> int | None:
    """The length that :func:`gzip_member` noted, if the header has it."""
    if head[:4] == b"\x1f\x8b\x08\x04" and head[12:14] == b"sl":
        return struct.unpack("<I", head[16:20])[0]
    return None


def parsed_headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def stored_records(file: pa.NativeFile, compressed: bool) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """The headers of each record and a function that reads its block.

    Blocks that are not asked for are skipped.
    """
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        inflater = zlib.decompressobj(31) if compressed else None
        data, known = b"", None

        def more(n: int) -> None:
            nonlocal data
            chunk = file.read(n)
            if not chunk:
                raise ValueError(f"a record that starts at byte {at} is cut off")
            data += inflater.decompress(chunk) if inflater else chunk

        if compressed:
            known = member_length(file.read(20))
            file.seek(at)
        while (end := data.find(b"\r\n\r\n")) < 0:
            more(2048)
        headers = parsed_headers(data[:end])
        start, length = end + 4, int(headers["content-length"])

        def block() -> bytes:
            while len(data) < start + length:
                more(1 << 16)
            return data[start : start + length]

        yield headers, block
        if known:
            at += known
        elif inflater:
            while not inflater.eof:
                more(1 << 16)
                data = b""
            at = file.tell() - len(inflater.unused_data)
        else:
            at += start + length + 4


def header_row(headers: dict[str, str]) -> dict[str, str | None]:
    row = {column: headers.get(header.lower()) for column, header in HEADERS.items()}
    if row["payload_digest"]:
        row["payload_digest"] = row["payload_digest"].removeprefix(DIGEST_PREFIX)
    return row


def http_parts(headers: dict[str, str], read: Callable[[], bytes]) -> tuple[int, bytes]:
    """The full payload's length and the payload that the record holds."""
    head, _, payload = read().partition(b"\r\n\r\n")
    return int(parsed_headers(head).get("content-length", len(payload))), payload


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, verify: bool):
        self.path, self.columns, self.verify = path, schema.names, verify
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes over equality and membership tests on header columns."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        groups: list[list[str]] = []
        room = 0
        for info in sorted(store.get_file_info(fs.FileSelector(root)), key=lambda f: f.path):
            if info.type == fs.FileType.File and info.base_name.endswith((".warc", ".warc.gz")) and info.size:
                if not groups or info.size > room:
                    groups.append([])
                    room = PARTITION_BYTES
                groups[-1].append(info.path)
                room -= info.size
        return [Files(group) for group in groups] or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        payload_asked = self.verify or not {"payload", "payload_bytes"}.isdisjoint(self.columns)
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for headers, block in stored_records(file, path.endswith(".gz")):
                    row = header_row(headers)
                    if any(row[column] not in values for column, values in self.wanted):
                        continue
                    if payload_asked:
                        row["payload_bytes"], row["payload"] = http_parts(headers, block)
                        if self.verify and row["record_type"] == "response":
                            if hashlib.sha256(row["payload"]).hexdigest() != row["payload_digest"]:
                                raise ValueError(f"the payload of {row['record_id']} does not have its digest")
                    yield tuple(row[column] for column in self.columns)


class WarcWriter(DataSourceArrowWriter):
    """Writes a file per task; files count once the job has given them their final names."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)
        path = posixpath.join(root, f"_{uuid.uuid4().hex}")
        with store.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, 256):
                    for row in batch.slice(start, 256).to_pylist():
                        out.write(gzip_member(render(row, self.date)))
        return Written(path)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            folder, name = posixpath.split(message.path)
            store.move(message.path, posixpath.join(folder, f"{name[1:]}.warc.gz"))

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Leaves unfinished files under names that readers pass over."""


class WarcSource(DataSource):
    """``warc``: options ``path``, ``verify`` (check payload digests) and ``date`` (of written records)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema, self.options.get("verify", "false").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to another folder")
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def read_warc(spark: SparkSession, path: str, columns: str = RECORDS, verify: bool = False) -> DataFrame:
    """The records of the archives in a folder, with the ``columns`` (a schema) of :data:`RECORDS` asked for.

    Lets the session push filters into Python data sources.
    """
    ship_package(spark)
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).option("verify", str(verify).lower()).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Add rows of :data:`RECORDS` to the archives in a folder."""
    spark = records.sparkSession
    ship_package(spark)
    spark.dataSource.register(WarcSource)
    records.select(*StructType.fromDDL(RECORDS).names).write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame) -> DataFrame:
    """A record per page (``page_id``, ``url``, ``html``), repeated payloads as revisits.

    Only digests are compared across pages; those that occur once stay out of
    the join. Null html is an empty payload.
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    large = F.octet_length("payload") >= LEAST_REVISITED
    first = written(
        digested.where(large)
        .groupBy(F.unhex("payload_digest").alias("digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first_id"),
        "repeated-payloads",
    )
    revisit = large & (F.col("first_id") != F.col("page_id"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))
    return digested.join(first, F.unhex("payload_digest") == F.col("digest"), "left").select(
        name("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, name("first_id")).alias("refers_to"),
        "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all crawled pages and reads the archives back: one row per page, payloads checked."""
    folder = fresh_folder(spark, "archives")
    write_warc(page_records(read_table(spark, tables_dir, "pages")), folder)
    columns = ", ".join(c for c in RECORDS.split(", ") if c != "payload binary")
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_warc(spark, folder, columns, verify=True).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri"
    )
