"""WARC archives: a writer that stores equal payloads once, and a Spark data source.

Every record is a gzip member of its own whose header carries the member's length (the
``sl`` field that the WARC standard describes). The data source plans one partition per
archive file. It reads a record's WARC header first, checks the pushed-down predicates on
record type, target URI and record id against it, and jumps over payloads nobody wants.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

from tenantlens.llm.storage import arrow_uri, shared_uri, stored
from tenantlens.sources.catalog import run_folder

#: Payloads from this size on are stored once; later records refer to the first.
MIN_REVISIT_BYTES = 100
FILE_BYTES = 64 << 20
_HEADER = struct.Struct("<4sIBBH2sHII")  # gzip header with an extra field: sl, 8, compressed and full length
COLUMNS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}


def gzip_member(data: bytes) -> bytes:
    """One gzip member that states its own length in its header."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = _HEADER.size + len(body) + 8
    head = _HEADER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(data))
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None] + [f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def page_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record with the HTTP header alone."""
    uri = None if uri is None else "".join(c for c in uri if c >= " ")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
              "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http;msgtype=response"}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return _record(fields, http if refers_to else http + payload)


def _writer(folder: str, date: str):
    def run(batches):
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        sink, part, size, count = None, "", 0, 0

        def finished() -> Iterator[pa.RecordBatch]:
            if sink is not None:
                sink.close()
                files.move(part, part.removesuffix(".tmp"))
                yield pa.RecordBatch.from_pydict({"path": [part.removesuffix(".tmp")], "records": pa.array([count], pa.int64())})

        for batch in batches:
            for row in (r for at in range(0, batch.num_rows, 500) for r in batch.slice(at, 500).to_pylist()):
                if sink is None or size > FILE_BYTES:
                    yield from finished()
                    part, size, count = f"{root}/{uuid.uuid4().hex}.warc.gz.tmp", 0, 0
                    sink = files.open_output_stream(part)
                refers_to = None if row["response"] is None else f"urn:page:{row['response']}"
                data = gzip_member(page_record(f"urn:page:{'' if row['key'] is None else row['key']}", row["uri"],
                                               (row["payload"] or "").encode("utf-8", "surrogatepass"), row["digest"], refers_to, date))
                sink.write(data)
                size += len(data)
                count += 1
        yield from finished()
    return run


def write_archives(pages: DataFrame, folder: str | None = None, key: str = "page_id", uri: str = "url",
                   payload: str = "html", date: str = "1970-01-01T00:00:00Z") -> tuple[list[str], str]:
    """Write a record for each row; return the archive files and their folder.

    Of equal payloads of at least MIN_REVISIT_BYTES bytes, the row with the smallest key is
    a response and the others revisit it. A null payload is empty. Rows that repeat that
    key are all responses. Files that a lost task left behind are not in the list.
    """
    folder = shared_uri(pages.sparkSession, folder or run_folder(pages.sparkSession, "warc"))
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    rows = pages.select(F.col(key).alias("key"), F.col(uri).alias("uri"), F.col(payload).alias("payload"),
                        F.sha2(F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8"), 256).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    marked = rows.join(first, "digest", "left").withColumn(
        "response", F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first")))
    written = stored(marked.mapInArrow(_writer(folder, date), "path string, records long"), "warc")
    return sorted(r.path for r in written.select("path").collect()), folder


def read_records(source, wanted, with_payload: bool = True) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """(header fields, payload) of each record whose header passes ``wanted``.

    Without ``with_payload``, or for other records, only the start of a member is
    decompressed. Members without a length field are read through to find their end.
    """
    at, end = 0, source.size()
    while at < end:
        source.seek(at)
        start = source.read(16 << 10)
        size = _HEADER.unpack_from(start)[7] if start[3] & 4 and start[12:14] == b"sl" else None
        unpack = zlib.decompressobj(31)
        data, given = unpack.decompress(start), len(start)
        while b"\r\n\r\n" not in data and not unpack.eof:
            more = source.read(16 << 10)
            given += len(more)
            data += unpack.decompress(more)
            if not more:
                break
        head, _, block = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
        passes = wanted(fields)
        if (passes and with_payload) or size is None:
            parts = [block]
            while not unpack.eof and (more := source.read(256 << 10)):
                given += len(more)
                parts.append(unpack.decompress(more))
            block = b"".join(parts)
            size = size or given - len(unpack.unused_data)
        at += size
        if passes:
            body = block[:int(fields.get("Content-Length", len(block)))]
            yield fields, body.partition(b"\r\n\r\n")[2] if with_payload else None


class ArchiveFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    """Reads archives; predicates on header columns are checked before a payload is touched."""

    def __init__(self, options):
        self.folder = arrow_uri(options["path"])
        self.names = options.get("files", "").split()
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.tests: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in COLUMNS:
                self.tests.append((f.attribute[0], frozenset(f.value if isinstance(f, In) else [f.value])))
            else:
                yield f

    def partitions(self):
        files, root = pyarrow.fs.FileSystem.from_uri(self.folder)
        if self.names:
            return [ArchiveFile(f"{root}/{n}") for n in self.names]
        found = files.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in found if f.path.endswith((".warc.gz", ".warc"))]

    def read(self, partition):
        if partition is None or not hasattr(partition, "path"):
            return
        files, _ = pyarrow.fs.FileSystem.from_uri(self.folder)
        with files.open_input_file(partition.path) as source:
            for fields, payload in read_records(source, lambda f: all(_column(f, c) in v for c, v in self.tests), self.with_payload):
                yield (*(_column(fields, c) for c in COLUMNS), payload)


def _column(fields: dict[str, str], column: str) -> str | None:
    value = fields.get(COLUMNS[column])
    if value is None:
        return None
    if column == "payload_digest":
        return value.removeprefix("sha256:")
    return value.strip("<>") if column in ("record_id", "refers_to") else value


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` leaves payloads out.

    Option ``files`` names the archives to read; by default it is all in the folder.
    """

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return ", ".join(f"{c} string" for c in COLUMNS) + ", payload binary"

    def reader(self, schema):
        return WarcReader(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` known to a session, with predicate push-down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archived_pages(pages: DataFrame, key: str = "page_id", **columns) -> DataFrame:
    """Write ``pages`` as archives and read them back: one row for each record.

    (key, payload_bytes, payload_digest, record_type, refers_to). Size and digest of a
    response are taken from the payload as read; a revisit has those of its response.
    """
    spark = pages.sparkSession
    files, folder = write_archives(pages, key=key, **columns)
    register_warc(spark)
    kind = pages.schema[key].dataType

    def page(column: str) -> Column:
        return F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast(kind)

    names = " ".join(f.rpartition("/")[2] for f in files)
    records = stored(spark.read.format("warc").option("files", names).load(folder).select(
        page("record_id").alias("key"), "record_type", page("refers_to").alias("refers_to"),
        F.when(F.col("record_type") == "response", F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest")),
        "warc") if files else spark.createDataFrame([], f"key {kind.simpleString()}, record_type string, refers_to "
                                                    f"{kind.simpleString()}, payload_bytes long, payload_digest string")
    first = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size"))
    revisits = records.where("record_type = 'revisit'").join(first, "payload_digest").withColumn("payload_bytes", F.col("size"))
    return records.where("record_type = 'response'").unionByName(revisits.drop("size")).select(
        F.col("key").alias(key), "payload_bytes", "payload_digest", "record_type", "refers_to")
