"""Web archives (WARC) of pages, with a two-level index of their captures."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletale.llm.common import stage
from tabletale.session import ensure_checkpoint_dir

#: Captures in one compressed block of the index.
BLOCK_CAPTURES = 2000
#: Smaller payloads are always stored whole.
LEAST_REVISIT_BYTES = 1000
#: Bytes of an archive that one task reads.
STRETCH = 1 << 24
CAPTURED = "2000-01-01T00:00:00Z"

_URL = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^#]*)", re.I)


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, given as a path or as a URI such as ``hdfs://`` or ``s3://``."""
    if re.match(r"file:/(?!/)", folder):
        folder = "file://" + folder[5:]
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def header_url(url: str) -> str:
    """A URL as it stands in a header, with white space and control characters escaped."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def url_key(url: str | None) -> str:
    """The sort key of a URL: its host's labels from right to left, then port, path and query; the fragment goes.

    A URL read from a header has the same key as the URL that was written.
    """
    url = header_url(url or "")
    found = _URL.match(url)
    if not found:
        return url
    host, port, rest = found.groups()
    return ",".join(reversed(host.lower().split("."))) + (port or "") + ")" + (rest or "/")


def record(kind: str, page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, original_url: str | None = None) -> bytes:
    """One compressed WARC record. A revisit has the HTTP headers of its payload only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {CAPTURED}"]
    if url is not None:
        head.append("WARC-Target-URI: " + header_url(url))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        if original_url is not None:
            head.append("WARC-Refers-To-Target-URI: " + header_url(original_url))
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, HTTP headers and payload of a compressed record."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = lambda x: dict(line.split(": ", 1) for line in x.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every page into compressed archives below ``folder``; returns one row per capture.

    A null page text is an empty payload. Of pages with equal payloads of at
    least ``LEAST_REVISIT_BYTES``, that with the largest id is stored whole,
    as are repeats of its row; the others become revisit records. A task
    that runs twice writes two files, of which only one is in the result.
    Captures: ``key``, ``url``, ``page``, ``file``, ``offset``, ``length``.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (
        pages.select(F.col(page_id).alias("page"), F.col(url).cast("string").alias("url"), F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
        .where(F.col("size") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page").alias("first"), F.max_by("url", "page").alias("first_url"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    linked = rows.join(shared, "digest", "left").select(
        F.col("page").cast("string").alias("page"), "url", "payload", "digest", F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to"), "first_url"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        name = f"{root}/{uuid.uuid4().hex}.warc.gz"
        file, at = None, 0
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                page, link, body, digest, refers_to, original_url = (c[i].as_py() for c in batch.columns)
                raw = record("revisit" if refers_to else "response", page or "", link, body, digest, refers_to, original_url)
                file = file or system.open_output_stream(name, compression=None)
                file.write(raw)
                found.append({"key": url_key(link), "url": link, "page": page, "file": name, "offset": at, "length": len(raw)})
                at += len(raw)
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=_CAPTURE)
        if file:
            file.close()

    opened(folder)[0].create_dir(opened(folder)[1], recursive=True)
    return stage(linked.mapInArrow(write, "key string, url string, page string, file string, offset long, length long"))


_CAPTURE = pa.schema([("key", pa.string()), ("url", pa.string()), ("page", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures by URL key into compressed blocks below ``folder``; returns one row per index file.

    A file holds a range of keys: its blocks, then its directory, which has
    the first key, place and size of each block. The result has each file's
    first key and its directory's place, so it stays as small as the number
    of partitions.
    """
    ordered = captures.repartitionByRange("key", "page", "file", "offset").sortWithinPartitions("key", "page", "file", "offset")
    schema = pa.schema([("first", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("captures", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        name, file, at, total = f"{root}/{uuid.uuid4().hex}.index.gz", None, 0, 0
        directory: list[tuple[str, int, int]] = []
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_CAPTURES):
                rows = batch.slice(start, BLOCK_CAPTURES).to_pylist()
                raw = gzip.compress("\n".join(json.dumps(list(r.values())) for r in rows).encode(), 6, mtime=0)
                file = file or system.open_output_stream(name, compression=None)
                file.write(raw)
                directory.append((rows[0]["key"], at, len(raw)))
                at, total = at + len(raw), total + len(rows)
        if file:
            raw = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            file.write(raw)
            file.close()
            yield pa.RecordBatch.from_pylist([{"first": directory[0][0], "file": name, "offset": at, "length": len(raw), "captures": total}], schema=schema)

    opened(folder)[0].create_dir(opened(folder)[1], recursive=True)
    return stage(ordered.mapInArrow(write, "first string, file string, offset long, length long, captures long"))


def _read(system: fs.FileSystem, file: str, offset: int, length: int) -> bytes:
    with system.open_input_file(file) as f:
        return f.read_at(length, offset)


def _block(system: fs.FileSystem, file: str, offset: int, length: int) -> list[dict]:
    return [dict(zip(_CAPTURE.names, json.loads(line), strict=True)) for line in gzip.decompress(_read(system, file, offset, length)).decode().split("\n")]


class CaptureIndex:
    """Finds a URL's captures with two binary searches and reads only their blocks and records."""

    def __init__(self, files: DataFrame, folder: str) -> None:
        self.system = opened(folder)[0]
        self.files = sorted((r.asDict() for r in files.collect()), key=lambda r: r["first"])

    def find(self, url: str | None) -> list[dict]:
        """All captures of a URL; none if it was never captured."""
        key, found = url_key(url), []
        for r in self._from(self.files, [f["first"] for f in self.files], key):
            directory = json.loads(gzip.decompress(_read(self.system, r["file"], r["offset"], r["length"])))
            for _, offset, length in self._from(directory, [d[0] for d in directory], key):
                found += [c for c in _block(self.system, r["file"], offset, length) if c["key"] == key]
        return found

    @staticmethod
    def _from(parts: list, firsts: list[str], key: str) -> list:
        """The parts that may hold ``key``: one before the first that starts with it, to the last that does."""
        return parts[max(0, bisect_left(firsts, key) - 1) : bisect_right(firsts, key)]

    def payload(self, capture: dict) -> bytes:
        """The payload of a capture; that of the original for a revisit, whose own record has none."""
        warc, _, payload = self._record(capture)
        if warc["WARC-Type"] != "revisit":
            return payload
        for other in self.find(warc.get("WARC-Refers-To-Target-URI")):
            if f"<urn:page:{other['page']}>" == warc["WARC-Refers-To"]:
                original, _, payload = self._record(other)
                if original["WARC-Type"] == "response" and original["WARC-Payload-Digest"] == warc["WARC-Payload-Digest"]:
                    return payload
        raise LookupError(f"The original of page {capture['page']} is not in the index")

    def _record(self, capture: dict) -> tuple[dict[str, str], dict[str, str], bytes]:
        return parse_record(_read(self.system, capture["file"], capture["offset"], capture["length"]))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record that the index lists, read back from the archives.

    Returns ``page``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``. Digest and size of a whole record are computed from
    the payload that was read; a revisit names those of the original.
    """

    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = opened(folder)[0]
        for batch in batches:
            for r in batch.to_pylist():
                for _, offset, length in json.loads(gzip.decompress(_read(system, r["file"], r["offset"], r["length"]))):
                    rows = _block(system, r["file"], offset, length)
                    yield pa.RecordBatch.from_pylist([{c: x[c] for c in ("file", "offset", "length")} for x in rows], schema=pa.schema([_CAPTURE.field(c) for c in ("file", "offset", "length")]))

    schema = pa.schema([("page", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, name, file = opened(folder)[0], None, None
        page = lambda x: x.removeprefix("<urn:page:").removesuffix(">") or None
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                if r["file"] != name:
                    if file:
                        file.close()
                    name, file = r["file"], system.open_input_file(r["file"])
                warc, http, payload = parse_record(file.read_at(r["length"], r["offset"]))
                whole = warc["WARC-Type"] == "response"
                found.append({
                    "page": page(warc["WARC-Record-ID"]),
                    "payload_bytes": len(payload) if whole else int(http["Content-Length"]),
                    "payload_digest": hashlib.sha1(payload).hexdigest() if whole else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "record_type": warc["WARC-Type"],
                    "refers_to": page(warc.get("WARC-Refers-To", "")),
                })
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
        if file:
            file.close()

    captures = index.repartition("file").mapInArrow(list_captures, "file string, offset long, length long")
    # The rows are few bytes each, so Spark would merge their partitions; the archives' bytes decide how many tasks read.
    stretches = captures.withColumn("stretch", F.floor(F.col("offset") / STRETCH))
    tasks = stretches.select("file", "stretch").distinct().count()
    spread = stretches.repartition(max(1, tasks), "file", "stretch").sortWithinPartitions("file", "offset").drop("stretch")
    return spread.mapInArrow(read, "page string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives in the shared checkpoint folder, indexed, and read back."""
    target = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    captures = write_archives(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), f"{target}/records")
    read = read_archives(write_index(captures, f"{target}/index"), target)
    return read.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
