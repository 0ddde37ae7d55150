"""Writing pages to WARC archives from many tasks, and reading them back.

Pages are range-sorted by key with bounds that depend on the keys alone, so a rerun writes the same
files. Each task writes gzip members, one for each record, and starts a new file when the last has reached the
rolling size. Files get temporary names that no other attempt uses. The list of files of the attempts
that Spark accepted is the manifest; those files get their final names, and readers open only what
the manifest lists. Files of failed attempts are therefore never read.

Of equal payloads one is stored as a response, and the others refer to it as revisits.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportmeter.llm.store import sent_if_small, stored
from sportmeter.session import run_folder

ROLL_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100
#: Payload in one task's range of keys, most ranges, and keys that are sampled for each to find its bounds.
RANGE_BYTES = 64 << 20
MAX_RANGES = 10_000
SAMPLED = 50
DATE = "2022-08-01T00:00:00Z"
MANIFEST = "file string, temporary string, records long, bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _storage(folder: str):
    """File system and path of a folder that may lie in any store that Arrow can write to."""
    from pyarrow import fs

    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record with its HTTP headers made anew; a revisit holds the headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c for c in url or f"urn:page:{page_id}" if c >= " ")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {DATE}", f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"X-Page-ID: {page_id}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to)}", f"X-Refers-To-Page-ID: {refers_to}"]
    if not url:
        lines.append("X-No-URL: 1")
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, roll: int) -> Iterator[pa.RecordBatch]:
    """Write pages in the order given; a row without html says what the pages of its key and digest refer to."""
    from pyspark import TaskContext

    task = TaskContext.get()
    store, path = _storage(folder)
    done, out, n, size = [], None, 0, 0

    def close() -> None:
        out.close()
        done.append((f"part-{task.partitionId():05d}-{len(done):05d}.warc.gz", name, n, size))

    revisit = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["html"] is None:
                revisit = row
                continue
            known = revisit and (revisit["page_id"], revisit["digest"]) == (row["page_id"], row["digest"])
            if out is None:
                name = f"writing-{task.partitionId():05d}-{len(done):05d}-{uuid.uuid4().hex}"
                out, n, size = store.open_output_stream(f"{path}/{name}", compression=None), 0, 0
            member = gzip.compress(warc_record(row["page_id"], row["url"], row["html"].encode(), row["digest"], revisit["refers_to"] if known else None), 5, mtime=0)
            out.write(member)
            n, size = n + 1, size + len(member)
            if size >= roll:
                close()
                out = None
    if out is not None:
        close()
    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*done), (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)] if done else [pa.array([], pa.string()), pa.array([], pa.string()), pa.array([], pa.int64()), pa.array([], pa.int64())], names=["file", "temporary", "records", "bytes"])


def _name(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Give the accepted files their final names; a repeated attempt finds its work done."""
    from pyarrow import fs

    store, path = _storage(folder)
    for batch in batches:
        for row in batch.to_pylist():
            if store.get_file_info(f"{path}/{row['temporary']}").type != fs.FileType.NotFound:
                store.move(f"{path}/{row['temporary']}", f"{path}/{row['file']}")
        yield batch


def write_warc(pages: DataFrame, folder: str | None = None, roll_bytes: int = ROLL_BYTES) -> str:
    """Write (page_id, url, html) to archives in a new folder and return it.

    The folder must be one that all executors can write to; by default it is made in the session's
    shared folder. Null html is an empty payload, a null url is kept as missing. Of payloads with at least 100
    equal bytes the smallest page_id is the response. Rows with equal keys are written each.
    """
    folder = folder or run_folder(pages.sparkSession, "warc")
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    # Which payloads are equal is settled among digests; each page is then moved once.
    digests = stored(rows.select("page_id", "digest", F.octet_length("html").cast("long").alias("size")), "digests")
    first = digests.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(sent_if_small(stored(first, "first"), 100), "digest").where("refers_to < page_id").select("page_id", "digest", "refers_to").distinct()
    bounds = range_bounds(digests)
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    dealt = both.repartitionById(len(bounds) + 1, range_of(F.col("page_id"), bounds))
    ordered = dealt.sortWithinPartitions("page_id", "digest", F.col("refers_to").asc_nulls_last(), "url")

    store, path = _storage(folder)
    store.create_dir(path, recursive=True)
    written = ordered.mapInArrow(partial(_write, folder=folder, roll=roll_bytes), MANIFEST)
    written.write.parquet(f"{folder}/accepted")
    accepted = pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/accepted")
    accepted.mapInArrow(partial(_name, folder=folder), MANIFEST).write.parquet(f"{folder}/manifest")
    return folder


def range_bounds(digests: DataFrame) -> list[int]:
    """Keys that cut (page_id, size) into ranges of about RANGE_BYTES, at most MAX_RANGES of them.

    They are quantiles of a sample chosen by the keys alone, so a rerun finds the same ones. The sample
    holds some SAMPLED keys for each range.
    """
    n, size = digests.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(1, min(MAX_RANGES, -(-size // RANGE_BYTES)))
    every = max(1, n // (ranges * SAMPLED))
    sample = sorted(r[0] for r in digests.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").collect())
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most `key`, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    if not steps:
        return F.lit(0)
    table = F.lit(bounds)
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at))


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if hashlib.sha256(block).hexdigest() != headers["warc-block-digest"].removeprefix("sha256:"):
            raise ValueError(f"the block of {headers['warc-record-id']} is damaged")
        stream.readline(), stream.readline()
        yield headers, block


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    store, path = _storage(folder)
    for batch in batches:
        for file in batch.column("file").to_pylist():
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.open(raw) as stream:
                for headers, block in parse_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    refers = headers.get("x-refers-to-page-id")
                    rows.append((int(headers["x-page-id"]), None if "x-no-url" in headers else headers["warc-target-uri"], size, headers["warc-payload-digest"].removeprefix("sha256:"),
                                 headers["warc-type"], int(refers) if refers else None, payload if refers is None else None))
                    held += len(block)
                    if held > 8 << 20:
                        yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds, strict=True)], names=names)
                        rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds, strict=True)], names=names)


def read_warc(spark, folder: str) -> DataFrame:
    """The records of the archives that the folder's manifest lists; revisits have a null payload.

    Every block is checked against its digest; a damaged record is an error.
    """
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(partial(_read, folder=folder), RECORDS)
