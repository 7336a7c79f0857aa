"""WARC records in ZIP-packaged web archives.

A package is a ZIP file with two stored members, as in the WACZ format: a WARC file in
which every record is a gzip member of its own, and an index with each record's place.
The reader parses the ZIP's central directory, also in its ZIP64 form, to find out where
the members lie, and then reads records by their byte ranges.  Nothing is extracted, and a
large package is read by many tasks.
"""

from __future__ import annotations

import gzip
import json
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Smaller payloads are always stored in full.
LEAST_SHARED_BYTES = 100
#: Bytes of a package that are read one after the other.
RANGE_BYTES = 4 << 20

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# -- writing ------------------------------------------------------------------------

def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response"}
    block = _HTTP + (payload if refers_to is None else b"")
    lines = [f"{k}: {v}" for k, v in head.items() if v is not None] + [f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write pages ``(page_id, url, html)`` as WARC records, one package per partition.

    Payloads are the html in UTF-8, null as empty.  Of equal payloads of 100 bytes or more
    only that of the smallest id is stored; the others become revisit records that refer to
    it.  Page ids are distinct integers.  ``folder`` is one that all executors reach; a task
    that is run again replaces its package.  ``date`` is the time of the crawl.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n"))
    shared = digests.where(F.col("n") >= LEAST_SHARED_BYTES)
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
    revisits = shared.join(first.where("pages > 1"), "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    rows = pages.join(revisits, "page_id", "left").select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, base = FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/part-{task.partitionId():05d}.wacz"
        unfinished = f"{path}.{task.taskAttemptId()}"
        index, at = [], 0
        with store.open_output_stream(unfinished) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for row in batch.to_pylist():
                        packed = gzip.compress(_record(**row, date=date), 1, mtime=0)
                        records.write(packed)
                        index.append(json.dumps({"id": row["page_id"], "offset": at, "length": len(packed)}))
                        at += len(packed)
            package.writestr(INDEX, "\n".join(index))
        store.move(unfinished, path)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)])], ["path", "records"])

    rows.mapInArrow(write, "path string, records long").agg(F.sum("records")).collect()


# -- reading ------------------------------------------------------------------------

def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes start in a ZIP file, and how many there are.

    Reads the central directory only, and the fixed part of each member's own header.
    """
    size = file.size()
    tail = file.read_at(min(size, 22 + 0xFFFF), max(size - 22 - 0xFFFF, 0))
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator.startswith(b"PK\6\7"):  # the ZIP64 record has the full sizes
        record = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = file.read_at(length, start), 0, {}
    while at < len(directory):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:  # fields that overflow stand in the ZIP64 extra field, in this order
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = header + 30 + own_name + own_extra, packed
        at += 46 + n_name + n_extra + n_comment
    return members


def _open(path: str) -> pa.NativeFile:
    store, inner = FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)
    return store.open_input_file(inner)


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with _open(path) as file:
                members = stored_members(file)
                start, length = members[INDEX]
                entries = [json.loads(x) for x in file.read_at(length, start).splitlines()]
            begin = members[RECORDS][0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(entries), pa.string()), pa.array([begin + e["offset"] for e in entries], pa.int64()),
                 pa.array([e["length"] for e in entries], pa.int64())], ["path", "offset", "length"])


def parse_record(record: bytes) -> tuple[int, str, str | None, int | None, bytes]:
    """``(page_id, record_type, url, refers_to, payload)`` of an unpacked record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return page("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Target-URI"), page("WARC-Refers-To"), payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file, opened = None, None
    for batch in batches:
        rows = []
        for path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if path != opened:
                file, opened = _open(path), path
            rows.append(parse_record(gzip.decompress(file.read_at(length, offset))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()))],
            ["page_id", "record_type", "url", "refers_to", "payload"])


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all packages in a folder: ``(page_id, record_type, url, refers_to,
    payload)``.  A revisit's payload is empty; that of ``refers_to`` holds for it."""
    packages = spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder)
    n_bytes = packages.agg(F.sum("length")).first()[0] or 0
    records = packages.select("path").mapInArrow(_locate, "path string, offset long, length long")
    # places are small whatever they point to, so Spark can't tell how many tasks should read
    tasks = max(-(-n_bytes // RANGE_BYTES), spark.sparkContext.defaultParallelism)
    return (
        records.repartition(tasks, "path", F.floor(F.col("offset") / RANGE_BYTES))
        .sortWithinPartitions("path", "offset")
        .mapInArrow(_read, "page_id long, record_type string, url string, refers_to long, payload binary"))
