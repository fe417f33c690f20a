"""Web archives: write pages as WARC records and read them back.

Payloads are served in chunks, as web servers send them.  A record whose block is larger
than a segment is split: continuation records carry the rest and name the first record as
their origin.  A page whose payload another page has as well is a revisit of that page.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.common import stored
from tenderflow.session import work_path

VERSION = b"WARC/1.1"
CHUNK = 16_384

# A file holds at most this many records of at most one segment each, which bounds the
# memory that reading it takes; 1,000 segments of 64 KiB are 64 MB.
SEGMENT, RECORDS = 65_536, 1_000


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items() if v is not None), b"Content-Length: %d" % len(block)]
    # The file writer ends every row with the last of the line breaks that close a record.
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n"


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing: sizes in hexadecimal before the pieces, closed by an empty one."""
    pieces = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    pieces, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(pieces)
        if body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("a chunk is shorter or longer than its size says")
        pieces.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def records(id: int | None, url: str | None, payload: bytes, original: int | None) -> list[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    name = digest(payload)
    urn = lambda page: f"<urn:page:{page}:{name}>"
    address = "".join(c if c > " " else "%%%02X" % ord(c) for c in url or "") or None
    head = {"WARC-Record-ID": urn(id), "WARC-Target-URI": address, "WARC-Payload-Digest": f"sha1:{name}",
            "Content-Type": "application/http;msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is not None and original != id:
        return [_record({"WARC-Type": "revisit", "WARC-Refers-To": urn(original),
                         "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **head},
                        status + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT:
        return [_record({"WARC-Type": "response", **head}, block)]
    parts = [block[i:i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    found = [_record({"WARC-Type": "response", "WARC-Segment-Number": 1, **head}, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        found.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{id}:{name}:{n}>", "WARC-Segment-Number": n,
                              "WARC-Segment-Origin-ID": urn(id), "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part))
    return found


def write_archives(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> str:
    """Write a page's records to gzipped WARC files in a new shared folder; returns the folder.

    Of pages with equal payloads of at least ``least`` bytes the one with the largest id is
    written as response and the others as revisits of it.  A NULL payload is empty; a page
    without an id is always a response.
    """
    payload = F.coalesce(F.col(f"`{html}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{url}`").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = stored(rows.filter(F.octet_length("payload") >= least).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "shared-payloads")

    @F.arrow_udf("array<binary>")
    def build(ids: pa.Array, urls: pa.Array, payloads: pa.Array, originals: pa.Array) -> pa.Array:
        return pa.array([records(*row) for row in zip(ids.to_pylist(), urls.to_pylist(), payloads.to_pylist(), originals.to_pylist())],
                        type=pa.list_(pa.binary()))

    original = F.when(F.col("id").isNotNull(), F.col("original"))
    built = rows.join(shared, "digest", "left").select(F.explode(build("id", "url", "payload", original)).alias("record"))
    folder = work_path(pages.sparkSession, "archives")
    (built.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS).option("zlib.compress.level", "BEST_SPEED").text(folder))
    return folder


RECORD = "type string, id string, origin string, segment int, total long, refers_to string, url string, digest string, block binary"


def parse(file: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, in order."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin where the one before it ends")
        head = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            head[name.decode().lower()] = value.strip().decode()
        size = int(head["content-length"])
        block = file.read(size)
        if len(block) != size:
            raise ValueError("an archive ends inside a record")
        yield {"type": head["warc-type"], "id": head["warc-record-id"], "origin": head.get("warc-segment-origin-id", head["warc-record-id"]),
               "segment": int(head["warc-segment-number"]) if "warc-segment-number" in head else None,
               "total": int(head["warc-segment-total-length"]) if "warc-segment-total-length" in head else None,
               "refers_to": head.get("warc-refers-to"), "url": head.get("warc-target-uri"),
               "digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None, "block": block}


def read_records(spark, folder: str) -> DataFrame:
    """One row per record of the gzipped archives in a folder."""
    kind = pa.schema([("type", pa.string()), ("id", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
                      ("refers_to", pa.string()), ("url", pa.string()), ("digest", pa.string()), ("block", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for record in parse(gzip.open(io.BytesIO(content.as_py()))):
                    held.append(record)
                    size += len(record["block"])
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema=kind)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=kind)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(unpack, RECORD)


def reassemble(found: DataFrame) -> DataFrame:
    """Whole records: continuations joined to their origin in the order of their numbers.

    Only segmented records are grouped.  The length must be the total that the last segment
    states, else the job fails.  Equal records written twice come back twice.
    """
    whole = found.filter("segment IS NULL").select("type", "id", "refers_to", "url", "digest", "block")
    parts = (found.filter("segment IS NOT NULL").groupBy("origin", "segment")
             .agg(*[F.first(c).alias(c) for c in ("url", "digest", "block", "total")], F.count("*").alias("copies")))
    joined = parts.groupBy("origin").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("segment", "block"))), lambda s: F.hex(s["block"])), "").alias("hex"),
        F.max("total").alias("total"), F.max("copies").alias("copies"), F.max("url").alias("url"), F.max("digest").alias("digest"))
    block = F.unhex("hex")
    checked = F.when(F.octet_length(block) == F.col("total"), block).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing of "), F.col("origin"))).cast("binary"))
    return whole.unionByName(joined.select(F.lit("response").alias("type"), F.col("origin").alias("id"), F.lit(None).cast("string").alias("refers_to"),
                                           "url", "digest", checked.alias("block"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col"))


def _payload(block: bytes) -> tuple[bytes | None, int]:
    """The payload of an HTTP response, if the block has one, and its length."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    if fields.get(b"transfer-encoding") == b"chunked":
        body = dechunked(body)
        return body, len(body)
    return (body or None), int(fields.get(b"content-length", len(body)))


def payloads(block: Column, name: Column) -> Column:
    """Payload and length of each record; fails if a payload does not have the digest that its record states."""
    @F.arrow_udf("payload binary, bytes long")
    def compute(blocks: pa.Array, names: pa.Array) -> pa.Array:
        found = [_payload(b.as_py()) for b in blocks]
        for (payload, _), stated in zip(found, names.to_pylist()):
            if payload is not None and stated is not None and digest(payload) != stated:
                raise ValueError(f"a payload does not have its digest {stated}")
        return pa.array([{"payload": p, "bytes": n} for p, n in found], type=pa.struct([("payload", pa.binary()), ("bytes", pa.int64())]))

    return compute(block, name)


def read_pages(spark, folder: str) -> DataFrame:
    """(id, url, type, refers_to, digest, payload, bytes): the archived pages; revisits have no payload of their own."""
    page = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d+):", 1).try_cast("long")
    found = reassemble(read_records(spark, folder)).withColumn("found", payloads(F.col("block"), F.col("digest")))
    return found.select(page("id").alias("id"), "url", "type", page("refers_to").alias("refers_to"), "digest", "found.payload", "found.bytes")
