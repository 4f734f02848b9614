"""Web archives: WARC files, a two-level capture index, and range reads through it.

Records are written by Spark's text writer, whose line separator is the blank
line that ends a WARC record. The index lists every capture by its URL with the
host reversed, sorted and cut into compressed blocks; a sparse directory holds
each block's first key.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.common import written
from lacuna.session import ship_package

END = b"\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:page:"
CAPTURE = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, payload string")


def _lines(*fields: tuple[str, str | Column]) -> Column:
    """WARC header lines; a field whose value is null is left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *[
        F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v) for name, v in fields])


def write_archive(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least: int = 1000,
                  records_per_file: int = 2000) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) below ``folder``.

    Of records whose equal payloads have at least ``least`` bytes, the one with
    the largest page_id holds the payload and the others refer to it; shorter
    ones are always whole. A null html is an empty payload. A null url leaves the
    target out, and control characters and spaces in it become %20. Rows with a
    null page_id are whole records without a page number.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"), html.alias("html"),
                        F.octet_length(html).alias("bytes"), F.sha1(html.cast("binary")).alias("digest"))
    shared = written(rows.where(F.col("bytes") >= least).groupBy("digest")
                     .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select("digest", "first"), "shared-payloads")
    rows = rows.join(shared, "digest", "left")
    again = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    urn = lambda c: F.concat(F.lit(f"<{URN}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    body = F.when(again, F.lit("")).otherwise(F.col("html"))
    header = _lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", urn("page_id")),
        ("WARC-Date", date), ("WARC-Target-URI", F.col("url")), ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("WARC-Payload-Length", F.col("bytes").cast("string")),
        ("WARC-Profile", F.when(again, REVISIT)), ("WARC-Refers-To", F.when(again, urn("first"))),
        ("Content-Length", (F.octet_length(body) + len(HTTP)).cast("string")))
    (rows.select(F.concat(header, F.lit("\r\n\r\n"), F.lit(HTTP), body).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(folder))


def open_file(path: str) -> pa.NativeFile:
    """A file of any store that Arrow knows, for reads at an offset."""
    uri = path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path
    store, name = pyarrow.fs.FileSystem.from_uri(uri)
    return store.open_input_file(name)


def parse_header(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def capture_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then port, path and query; empty for null."""
    if not url or "://" not in url:
        return url or ""
    rest = url.split("://", 1)[1]
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host, colon, port = rest[:cut].lower().partition(":")
    return ",".join(reversed(host.split("."))) + ")" + colon + port + rest[cut:]


def scan_records(path: str, size: int, chunk: int = 1 << 22) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Offset, length and header of each record of a file, read piece by piece."""
    with open_file(path) as f:
        start, held = 0, b""
        while start < size:
            end = held.find(END)
            while end < 0:
                more = f.read_at(chunk, start + len(held))
                if not more:
                    raise ValueError(f"{path}: no end of header after {start}")
                held += more
                end = held.find(END)
            header = parse_header(held[:end])
            length = end + len(END) + int(header["Content-Length"]) + len(END)
            yield start, length, header
            start, held = start + length, held[length:]


def build_index(spark: SparkSession, folder: str, index: str, lines_per_block: int = 500) -> None:
    """Index every record below ``folder``: compressed blocks of sorted lines, each stored with its first key."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", "length")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                found = [(capture_key(h.get("WARC-Target-URI")), path, at, n) for at, n, h in scan_records(path, size)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["key", "file", "offset", "size"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*[batch.column(c).to_pylist() for c in ("key", "file", "offset", "size")]))
            for i in range(0, len(rows), lines_per_block):
                part = rows[i:i + lines_per_block]
                lines = "\n".join(f"{k}\t{f}\t{o}\t{n}" for k, f, o, n in part)
                yield pa.RecordBatch.from_arrays([pa.array([part[0][0]]), pa.array([part[-1][0]]),
                                                  pa.array([zlib.compress(lines.encode())])], ["first", "last", "block"])

    found = written(files.mapInArrow(entries, "key string, file string, offset long, size long"), "captures")
    (found.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
     .mapInArrow(pack, "first string, last string, block binary").write.parquet(index))


def block_lines(block: bytes) -> list[tuple[str, str, int, int]]:
    rows = (line.rsplit("\t", 3) for line in zlib.decompress(block).decode().split("\n"))
    return [(k, f, int(o), int(n)) for k, f, o, n in rows]


def read_capture(file: pa.NativeFile, offset: int, size: int) -> dict:
    """One record, read by its range. The digest is taken from the payload itself where there is one."""
    head, _, block = file.read_at(size, offset)[:-len(END)].partition(END)
    h = parse_header(head)
    payload = block.partition(END)[2]
    number = lambda name: int(v) if (v := h.get(name, "<>")[1:-1].removeprefix(URN)) else None
    whole = h["WARC-Type"] == "response"
    return {"page_id": number("WARC-Record-ID"),
            "payload_bytes": len(payload) if whole else int(h["WARC-Payload-Length"]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if whole else h["WARC-Payload-Digest"][5:],
            "record_type": h["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": h.get("WARC-Target-URI"),
            "payload": payload.decode() if whole else None}


def read_archive(spark: SparkSession, index: str, columns: list[str] | None = None) -> DataFrame:
    """Every capture of an index, read from the archives by range, file after file."""
    ship_package(spark)
    chosen = columns or [c.split()[0] for c in CAPTURE.split(", ")]
    schema = ", ".join(c for c in CAPTURE.split(", ") if c.split()[0] in chosen)
    types = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string()}[c.split()[1]]) for c in schema.split(", ")])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block").to_pylist():
                _, files, offsets, sizes = zip(*block_lines(block))
                yield pa.RecordBatch.from_arrays([pa.array(files), pa.array(offsets), pa.array(sizes)],
                                                 ["file", "offset", "size"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = zip(*[batch.column(c).to_pylist() for c in ("file", "offset", "size")])
            held = []
            for name, offset, size in rows:
                if name != path:
                    path, file = name, open_file(name)
                held.append({k: v for k, v in read_capture(file, offset, size).items() if k in chosen})
                if len(held) == 500:
                    yield pa.RecordBatch.from_pylist(held, types)
                    held = []
            yield pa.RecordBatch.from_pylist(held, types)

    return (spark.read.parquet(index).select("block").mapInArrow(unpack, "file string, offset long, size long")
            .repartition("file").sortWithinPartitions("file", "offset").mapInArrow(fetch, schema))


def look_up(spark: SparkSession, index: str, url: str) -> list[dict]:
    """All captures of one URL: the directory names the blocks, a binary search in each finds the lines."""
    key = capture_key(url)
    blocks = spark.read.parquet(index).where((F.col("first") <= key) & (F.col("last") >= key)).select("block")
    found = []
    for row in blocks.toLocalIterator():
        lines = block_lines(row.block)
        at = bisect_left(lines, (key,))
        while at < len(lines) and lines[at][0] == key:
            with open_file(lines[at][1]) as f:
                found.append(read_capture(f, *lines[at][2:]))
            at += 1
    return found
