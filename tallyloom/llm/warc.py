"""Web archives (WARC) as a Spark data source.

``spark.read.format("warc")`` plans one task per archive file and takes filters
on the record type and other header fields with it: a record's headers are
parsed first, and a record that no filter wants is passed over.  It reads
archives of any origin, plain or compressed.  ``df.write.format("warc")`` writes
archives that any WARC reader can open.

Every record written is one gzip member, which states its own size in an extra
field.  Where that field is present, the reader jumps over unwanted records and
never decompresses their payloads; elsewhere it has to, to find their end.
Captures of a payload that is stored elsewhere are ``revisit`` records without
one; they name the record that has it and keep the payload's size and digest.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
    IsNotNull, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "Payload-Length"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PUSHED = ("record_id", "record_type", "target_uri", "refers_to")      # header fields that every archive states alike
GZIP = b"\x1f\x8b"
MEMBER_START = GZIP + b"\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sH", 12, b"bs", 8)      # no time, any system; one extra field
READ_BYTES = 1 << 16
FILE_BYTES = 256 << 20
MANIFEST = "_archives.json"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and folder of a local path or a URI."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _member(data: bytes) -> bytes:
    """One gzip member whose extra field holds its own size."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = len(MEMBER_START) + 8 + len(body) + 8
    return MEMBER_START + struct.pack("<Q", size) + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _clean(value) -> str:
    return " ".join(str(value).split())


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record_id, target_uri, refers_to, payload: bytes, date: str) -> bytes:
    """One record: a ``revisit`` if it refers to another, else a ``response``."""
    block = HTTP % len(payload) + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"Payload-Length: {len(payload)}"]
    lines += [f"WARC-Record-ID: <{_clean(record_id)}>"] if record_id is not None else []
    lines += [f"WARC-Target-URI: {_clean(target_uri)}"] if target_uri is not None else []
    lines += [f"WARC-Refers-To: <{_clean(refers_to)}>", f"WARC-Profile: {PROFILE}"] if refers_to is not None else []
    return _member(("\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n")


class ArchiveBytes:
    """The bytes of an archive in order: plain, or unpacked from any number of
    gzip members."""

    def __init__(self, file):
        self._file, self._ready, self._raw, self._unzip, self._next = file, b"", b"", None, None
        self._packed = self._more_raw() and self._raw.startswith(GZIP)

    def _more_raw(self) -> bool:
        chunk = self._file.read(READ_BYTES)
        self._raw += chunk
        return bool(chunk)

    def _unpack(self) -> bytes:
        """The next bytes, or none at the end of the archive."""
        data = b""
        while not data and (self._raw or self._more_raw()):
            if not self._packed:
                data, self._raw = self._raw, b""
                continue
            if self._unzip is None:
                while len(self._raw) < len(MEMBER_START) + 8 and self._more_raw():
                    pass
                start = self._file.tell() - len(self._raw)
                self._next = (start + struct.unpack_from("<Q", self._raw, len(MEMBER_START))[0]
                              if self._raw.startswith(MEMBER_START) else None)
                self._unzip = zlib.decompressobj(31)
            data, self._raw = self._unzip.decompress(self._raw), b""
            if self._unzip.eof:
                self._raw, self._unzip = self._unzip.unused_data, None
        return data

    def head(self) -> bytes | None:
        """Everything up to the next empty line, or None at the end."""
        while b"\r\n\r\n" not in (ready := self._ready.lstrip(b"\r\n")):
            more = self._unpack()
            if not more:
                if ready:
                    raise ValueError("the archive ends within a record's headers")
                return None
            self._ready = ready + more
        head, self._ready = ready.split(b"\r\n\r\n", 1)
        return head

    def blocks(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in parts."""
        while size:
            if not self._ready and not (part := self._unpack()):
                raise ValueError("the archive ends within a record")
            part = self._ready or part
            yield part[:size]
            self._ready = part[size:]
            size -= min(size, len(part))

    def skip(self, size: int) -> None:
        """Pass over the rest of a record, unread if the archive says where the next one is."""
        if self._next is None:
            for _ in self.blocks(size):
                pass
        elif self._unzip is not None:
            self._file.seek(self._next)
            self._ready, self._raw, self._unzip = b"", b"", None
        else:
            self._ready = b""       # the member is read to its end


def read_records(file, wanted, with_payload: bool) -> Iterator[tuple]:
    """Rows of one archive whose header fields satisfy ``wanted``.

    The payload is what follows the HTTP headers, or the whole block of a record
    without them.  Its size and digest are taken from its bytes where it is
    read, and from the record's headers otherwise (null if these are silent).
    """
    archive = ArchiveBytes(file)
    while (head := archive.head()) is not None:
        fields = {name.strip().lower(): value.strip() for name, _, value in
                  (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])}
        row = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        row["payload_bytes"] = row["payload_bytes"] and int(row["payload_bytes"])
        size, payload = int(fields.get("content-length", 0)), None
        if not wanted(row):
            archive.skip(size)
            continue
        if with_payload and row["record_type"] != "revisit":
            payload = b"".join(archive.blocks(size))
            if fields.get("content-type", "").startswith("application/http"):
                payload = payload.partition(b"\r\n\r\n")[2]
            row |= {"payload_digest": payload_digest(payload), "payload_bytes": len(payload)}
        else:
            archive.skip(size)
        yield (*row.values(), payload)


def archives_in(path: str) -> list[str]:
    """The archives of a folder: those its list names, if a job of this library
    wrote it, else all ``.warc`` and ``.warc.gz`` files in and below it.  A path
    to a file is that archive."""
    system, root = open_folder(path)
    if system.get_file_info(root).type == fs.FileType.File:
        return [root]
    if system.get_file_info(f"{root}/{MANIFEST}").type == fs.FileType.File:
        with system.open_input_stream(f"{root}/{MANIFEST}") as file:
            return [f"{root}/{name}" for name in json.loads(file.read())]
    found = system.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted(info.path for info in found if info.is_file and info.path.endswith((".warc", ".warc.gz")))


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One task per archive; header filters are applied before payloads."""

    def __init__(self, path: str, with_payload: bool):
        self._path, self._with_payload = path, with_payload
        self._wanted: list[tuple[str, frozenset | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for item in filters:
            name = item.attribute[0] if getattr(item, "attribute", None) else None
            if name not in PUSHED:
                yield item
            elif isinstance(item, EqualTo):
                self._wanted.append((name, frozenset([item.value])))
            elif isinstance(item, In):
                self._wanted.append((name, frozenset(item.value)))
            elif isinstance(item, IsNotNull):
                self._wanted.append((name, None))
            else:
                yield item

    def partitions(self) -> list[Archive]:
        return [Archive(path) for path in archives_in(self._path)] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[tuple]:
        if not partition.path:
            return
        system, _ = open_folder(self._path)
        wanted = self._wanted

        def passes(row: dict) -> bool:
            return all(row[name] is not None if values is None else row[name] in values for name, values in wanted)

        with system.open_input_file(partition.path) as file:
            yield from read_records(file, passes, self._with_payload)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes archives of its own; the list of those that count is
    written last, so files of lost or repeated tasks are never read."""

    def __init__(self, path: str):
        self._path = path
        self._date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = open_folder(self._path)
        system.create_dir(folder, recursive=True)
        names, file = [], None
        try:
            for batch in iterator:
                columns = [batch.column(name) for name in ("record_id", "target_uri", "refers_to", "payload")]
                for values in zip(*columns):
                    record_id, uri, refers_to, payload = (v.as_py() for v in values)
                    if file is None or file.tell() > FILE_BYTES:
                        if file:
                            file.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        file = system.open_output_stream(f"{folder}/{names[-1]}", compression=None)
                    file.write(encode_record(record_id, uri, refers_to, payload or b"", self._date))
        finally:
            if file:
                file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = open_folder(self._path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{MANIFEST}") as file:
            file.write(json.dumps([name for m in messages if m for name in m.names]).encode())


class WarcSource(DataSource):
    """Options: ``path``, and ``payload`` (``false`` leaves payloads null and
    undecoded)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_warc(records: DataFrame, path: str) -> None:
    """Archive ``records(record_id, target_uri, refers_to, payload)`` in a new
    folder.  A row with ``refers_to`` becomes a revisit; its payload is only
    measured.  A null payload is empty."""
    register_warc(records.sparkSession)
    (records.select("record_id", "target_uri", "refers_to", "payload")
     .write.format("warc").mode("append").option("path", path).save())


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    register_warc(spark)
    return spark.read.format("warc").option("path", path).option("payload", str(payload).lower()).load()


def with_revisits(pages: DataFrame, page_id: str, payload: str, smallest: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: for all but one of the rows with equal
    payloads of at least ``smallest`` bytes, the largest ``page_id`` among them;
    else null.  A null payload equals an empty one, and rows with a null id
    refer to the one with the largest id, if any has one."""
    digest = F.sha1(F.coalesce(F.col(payload).cast("binary"), F.lit(b"")))
    size = F.coalesce(F.octet_length(payload), F.lit(0))
    first = (pages.where(size >= smallest).groupBy(digest.alias("stored_digest"))
             .agg(F.max(page_id).alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    joined = pages.join(first, (digest == F.col("stored_digest")) & (size >= smallest), "left")
    refers_to = F.when(~F.col(page_id).eqNullSafe(F.col("stored_id")), F.col("stored_id"))
    return joined.withColumn("refers_to", refers_to).drop("stored_digest", "stored_id")
