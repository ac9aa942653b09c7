"""Web archives: writing pages as WARC records and reading them back whole.

Long records are written in segments and payloads in HTTP chunks, as crawlers
do. The reader groups continuation records by the record they continue, puts
them in order, checks the total length, and undoes the chunks. A payload that
occurred before is written as a revisit that refers to its first record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from salesmart.session import stored, work_dir

from .tables import read

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
REVISIT_FROM_BYTES = 0
# Records that one archive file holds at most, so that a file fits a task.
RECORDS_PER_FILE = 50_000
CAPTURED = "2025-01-01T00:00:00Z"
END = "\r\n\r\n"

_RECORD = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_SEGMENT = ", number int, total long, block binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _chunked(payload: bytes) -> bytes:
    out = []
    for i in range(0, len(payload), CHUNK_BYTES):
        piece = payload[i:i + CHUNK_BYTES]
        out += [b"%x\r\n" % len(piece), piece, b"\r\n"]
    return b"".join([*out, b"0\r\n\r\n"])


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in (headers | {"Content-Length": len(block)}).items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int) -> list[bytes]:
    """The records of a page: one revisit, one response, or a response and its continuations.

    A record is named by its page and payload, so pages that share an id are
    told apart, and a revisit can name the record it refers to.
    """
    digest = payload_digest(payload)
    shared = {
        "WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>", "WARC-Date": CAPTURED,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        return [_record(shared | {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>"}, block)]
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
    if len(block) <= segment_bytes:
        return [_record(shared, block)]
    pieces = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    out = [_record(shared | {"WARC-Segment-Number": 1}, pieces[0])]
    for n, piece in enumerate(pieces[1:], 2):
        out.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{digest}:{n}>", "WARC-Date": CAPTURED,
            "WARC-Segment-Origin-ID": shared["WARC-Record-ID"], "WARC-Segment-Number": n,
            "WARC-Segment-Total-Length": len(block) if n == len(pieces) else None,
        }, piece))
    return out


def revisits(pages: DataFrame, from_bytes: int) -> DataFrame:
    """``page_id`` and ``refers_to`` of the pages whose payload a page with a smaller id has too."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = stored(pages.where(F.octet_length(payload) >= from_bytes).select("page_id", F.sha1(payload).alias("hash")))
    first = stored(
        hashed.groupBy("hash").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    return stored(hashed.join(first, "hash").where("page_id > refers_to").select("page_id", "refers_to").distinct())


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, from_bytes: int = REVISIT_FROM_BYTES) -> None:
    """Write each row of ``page_id``, ``url``, ``html`` as a WARC record into gzipped archives below ``path``.

    A null html is an empty payload, a null url leaves out the target address.
    Of equal payloads of at least ``from_bytes`` the smallest id is written in
    full and the others refer to it. Rows that repeat an id are each written,
    and those without one are never revisits. Other columns are ignored.
    """
    def records(batches):
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            for i, u, html, first in rows:
                yield pa.RecordBatch.from_pydict({"record": page_records(i, u, html or b"", first, segment_bytes)})

    pages = pages.select("page_id", "url", "html")
    (
        pages.join(revisits(pages, from_bytes), "page_id", "left")
        .select(F.col("page_id").cast("long"), "url", F.encode("html", "UTF-8").alias("html"), F.col("refers_to").cast("long"))
        .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
        .write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")
    )


def _parsed(content: bytes):
    """The records of an archive, gzipped or plain, one at a time."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not a WARC record: {line[:80]!r}")
            continue
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(size := int(headers["content-length"]))
        if len(block) < size:
            raise ValueError(f"the archive ends inside record {headers.get('warc-record-id')}")
        yield headers, block


def decoded(record_id: str, kind: str, blocks: list[bytes], total: int | None, digest: str | None) -> tuple[int, str, bytes | None]:
    """Length, digest and payload of a record; the payload of a revisit is held by the record it refers to."""
    block = b"".join(blocks)
    if total is not None and len(block) != total:
        raise ValueError(f"{record_id}: its segments hold {len(block)} bytes, not {total}")
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().partition(b":")[::2] for line in head.split(b"\r\n")[1:])
    digest = digest and digest.removeprefix("sha1:")
    if kind == "revisit":
        return int(fields[b"content-length"]), digest, None
    payload = _unchunked(body) if b"chunked" in fields.get(b"transfer-encoding", b"") else body
    if digest not in (None, found := payload_digest(payload)):
        raise ValueError(f"{record_id}: the payload doesn't match its digest")
    return len(payload), found, payload


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), names)], [name for name, _ in names]
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``path``, each whole again.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, if asked for, ``payload``. Records that break off,
    miss a segment or differ from their digest raise an error. A record that
    was written several times is returned as often. Archives are read once:
    records in one piece are decoded at once, segments are stored.
    """
    def pieces(batches):
        for batch in batches:
            for content in batch.column(0):
                for h, block in _parsed(content.as_py()):
                    kind, number = h["warc-type"], h.get("warc-segment-number")
                    if kind not in ("response", "revisit", "continuation"):
                        continue
                    name, total = h.get("warc-segment-origin-id") or h["warc-record-id"], h.get("warc-segment-total-length")
                    digest, refers_to = h.get("warc-payload-digest"), h.get("warc-refers-to")
                    if number is None:
                        size, digest, payload = decoded(name, kind, [block], None, digest)
                        row = (name, kind, refers_to, size, digest, payload if payloads else None, None, None, None)
                    else:
                        row = (name, kind, refers_to, None, digest, None, int(number), total and int(total), block)
                    yield _rows(_RECORD + _SEGMENT, [row])

    def joined(batches):
        for batch in batches:
            for r in batch.to_pylist():
                numbers, copies = [p["number"] for p in r["parts"]], r["parts"][0]["copies"]
                whole = numbers == list(range(1, len(numbers) + 1)) and all(p["copies"] == copies for p in r["parts"])
                if not whole or r["total"] is None:
                    raise ValueError(f"{r['record_id']}: a segment is missing")
                size, digest, payload = decoded(r["record_id"], r["type"], [p["block"] for p in r["parts"]], r["total"], r["digest"])
                row = _rows(_RECORD, [(r["record_id"], r["type"], r["refers_to"], size, digest, payload if payloads else None)])
                for _ in range(copies):
                    yield row

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    read_once = stored(archives.select("content").mapInArrow(pieces, _RECORD + _SEGMENT))
    whole = read_once.where("number IS NULL").drop("number", "total", "block")
    # Copies of a segment are merged first, so that a record's group is only as long as its own page.
    segments = read_once.where("number IS NOT NULL").groupBy("record_id", "number").agg(
        F.min("record_type").alias("type"), F.min("refers_to").alias("refers_to"), F.min("payload_digest").alias("digest"),
        F.max("total").alias("total"), F.count(F.lit(1)).alias("copies"), F.min("block").alias("block"),
    )
    segmented = segments.groupBy("record_id").agg(
        F.min(F.when(F.col("number") == 1, F.col("type"))).alias("type"), F.min("refers_to").alias("refers_to"),
        F.min("digest").alias("digest"), F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("number", "copies", "block"))).alias("parts"),
    )
    out = whole.unionByName(segmented.mapInArrow(joined, _RECORD))
    return out if payloads else out.drop("payload")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the shared work folder and return the index of what the archives hold."""
    path = f"{work_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read(spark, root, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("long")
    return read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
