"""Web pages as WARC archives, written and read by all tasks at once.

Records are sorted by id and cut into parts by exact sums of their sizes, so the
same pages give the same archives, however Spark divides the work.  A page whose payload is that of another page becomes a revisit
record, which carries headers only.  Each task writes under temporary names and
reports its files in a manifest; only files of the manifest get their final
names, so what a lost or repeated task left behind never counts.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kindling.llm.common import column, saved

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = uuid.uuid5(uuid.NAMESPACE_URL, "urn:warc-records")
# Small inputs are cut into about as many parts, so that all tasks have work.
PARTS, LEAST_PART = 128, 1_000_000
MANIFEST = "temporary string, path string, records bigint, bytes bigint, sha1 string"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _record_uri(record_id: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(RECORDS, record_id)}>"


def warc_record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of the record ``refers_to``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_uri(record_id or f"{url} {digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else _record_uri(refers_to),
        "Source-ID": record_id,
        "Refers-To-Source-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


class _Archives:
    """The archives of one task attempt; a new one begins with each part, and once the last has reached its size."""

    def __init__(self, folder: str, max_bytes: int):
        self.files, self.folder = _file_system(folder)
        self.attempt, self.max_bytes = TaskContext.get().taskAttemptId(), max_bytes
        self.done: list[tuple] = []
        self.out = self.part = None

    def add(self, record: bytes, part: int) -> None:
        if part != self.part:
            self.close()
            self.part, self.number = part, 0
        if self.out is None:
            self.name = f"part-{part:05}-{self.number:05}.warc.gz"
            self.number += 1
            self.temporary = f"{self.name}.{self.attempt}.tmp"
            self.out = self.files.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self.records, self.bytes, self.sha1 = 0, 0, hashlib.sha1()
        self.out.write(record)
        self.records += 1
        self.bytes += len(record)
        self.sha1.update(record)
        if self.bytes >= self.max_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append((self.temporary, self.name, self.records, self.bytes, self.sha1.hexdigest()))
            self.out = None


def _part_starts(source: DataFrame, max_bytes: int) -> list:
    """The first id of each part: ids in order, cut where the sum of their sizes passes a multiple of the part's size."""
    sizes = source.where("id is not null").groupBy("id").agg(F.sum(F.octet_length("payload") + 500).alias("bytes"))
    placed = saved(sizes.orderBy("id").select("id", "bytes", F.monotonically_increasing_id().alias("place")), "page-sizes")
    total = placed.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    size = max(LEAST_PART, min(total // PARTS, 8 * max_bytes))
    # Sums within each sorted partition, and of the partitions before it.
    task = F.shiftright("place", 33).alias("task")
    before = F.coalesce(F.sum("bytes").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    tasks = placed.groupBy(task).agg(F.sum("bytes").alias("bytes")).select("task", before)
    within = F.sum("bytes").over(Window.partitionBy("task").orderBy("place"))
    summed = placed.select("id", "bytes", "place", task).withColumn("end", within).join(F.broadcast(tasks), "task")
    part = F.floor((F.col("before") + F.col("end") - F.col("bytes")) / size).alias("part")
    return sorted(row.start for row in summed.groupBy(part).agg(F.min("id").alias("start")).collect())


def write_warc(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", max_bytes: int = 1_000_000_000, min_revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page to new archives in ``folder`` and return their manifest.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is a response and the others revisit it.  A null payload is
    empty; a null URL has no header.  Rows that share that largest id are all
    responses, and so are rows of a group without any id.  ``folder`` has to be
    one that all executors reach.  An archive ends with the first record that
    takes it to ``max_bytes``, or with its part, which has at most eight times as
    many bytes before compression unless one id has more.  The manifest has each file's ``path``, number of
    ``records``, ``bytes`` and ``sha1``.
    """
    files, path = _file_system(folder)
    files.create_dir(path)
    payload = F.coalesce(column(payload_column).cast("binary"), F.lit(b""))
    source = pages.select(column(id_column).alias("id"), column(url_column).cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = source.where(F.octet_length("payload") >= min_revisit_bytes).select("id", "digest")
    shared = saved(large.groupBy("digest").agg(F.max("id").alias("target"), F.count("*").alias("pages")).where("pages > 1").drop("pages"), "shared-payloads")
    revisits = large.join(shared, "digest").where(~F.col("id").eqNullSafe(F.col("target"))).distinct()
    # A note on each revisit sorts right before its page, so payloads move only once.
    notes = revisits.select("id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", F.col("target").cast("string").alias("target"))
    records = source.select("id", F.lit(1).alias("kind"), "url", "payload", "digest", F.lit(None).cast("string").alias("target"))
    both = records.unionByName(notes)
    known = _part_starts(source, max_bytes)
    starts = np.array(known)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            parts = np.searchsorted(starts, pc.fill_null(ids, pa.scalar(known[0], ids.type)).to_numpy(zero_copy_only=False), "right") if known else np.zeros(len(ids), np.int64)
            yield batch.append_column("part", pa.array(parts, pa.int64()))

    placed = both.mapInArrow(place, StructType([*both.schema.fields, StructField("part", LongType())]))
    ordered = placed.repartition("part").sortWithinPartitions("part", "id", "kind", "url", "digest")
    ordered = ordered.select(F.col("id").cast("string"), "kind", "url", "payload", "digest", "target", "part")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives, targets, current = _Archives(folder, max_bytes), {}, None
        for batch in batches:
            for record_id, kind, url, content, digest, target, part in zip(*(part.to_pylist() for part in batch.columns), strict=True):
                if record_id != current:
                    targets, current = {}, record_id
                if kind == 0:
                    targets[digest] = target
                else:
                    archives.add(warc_record(record_id, url, content, targets.get(digest), date), part)
        archives.close()
        yield pa.RecordBatch.from_pylist([dict(zip(("temporary", "path", "records", "bytes", "sha1"), row, strict=True)) for row in archives.done], schema=pa.schema({"temporary": pa.string(), "path": pa.string(), "records": pa.int64(), "bytes": pa.int64(), "sha1": pa.string()}))

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        for batch in batches:
            for temporary, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if files.get_file_info(f"{path}/{name}").type == fs.FileType.NotFound:
                    files.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    written = saved(ordered.mapInArrow(write, MANIFEST), "warc-manifest")
    return saved(written.mapInArrow(commit, MANIFEST).select(F.concat(F.lit(folder.rstrip("/") + "/"), "path").alias("path"), "records", "bytes", "sha1"), "warc-committed")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    while stream.readline():
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def read_warc(manifest: DataFrame, payloads: bool = False) -> DataFrame:
    """Read the archives of a manifest back, one row per record.

    Returns ``record_id`` and ``refers_to`` (ids of the pages, as text; null for
    none), ``record_type``, ``url``, ``payload_bytes``, ``payload_digest`` (SHA-1
    in hexadecimal) and, where asked for, the ``payload``, null for revisits.  A
    response whose payload doesn't fit its digest is an error.
    """
    names = ["record_id", "refers_to", "record_type", "url", "payload_bytes", "payload_digest", "payload"]
    schema = pa.schema(list(zip(names, (*[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()), strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = _file_system(path)
                rows, held = [], 0
                with files.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in _records(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        revisit = headers["WARC-Type"] == "revisit"
                        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                        rows.append((headers.get("Source-ID"), headers.get("Refers-To-Source-ID"), headers["WARC-Type"], headers.get("WARC-Target-URI"), size, digest, payload if payloads and not revisit else None))
                        held += len(payload) if payloads else 100
                        if held > 32_000_000:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=schema)

    found = manifest.select("path").repartition("path").mapInArrow(read, "record_id string, refers_to string, record_type string, url string, payload_bytes bigint, payload_digest string, payload binary")
    return found if payloads else found.drop("payload")
