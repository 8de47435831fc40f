"""Web archives: write pages as WARC records, and read them back from their segments.

A payload that repeats another page's is written as a revisit that refers to
it. Blocks over a limit are cut into segments: the first under the record's own
id, the others as continuations that name it, the last with the total length.
Reading brings the segments of a record together by that id, orders them by
number, checks the total length and undoes the chunked transfer framing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES, CHUNK_BYTES = 4_096, 1_024
SMALLEST_REVISIT = 100
RECORDS_PER_FILE = 2_000
END = b"\r\n\r\n"
RECORD = (
    "record_id string, number int, total long, record_type string, page_id long, url string, "
    "payload_digest string, refers_to long, payload_bytes long, block binary"
)


def _record(kind: str, record_id: str, block: bytes, **fields: object) -> bytes:
    """A record without the two line ends that close it."""
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    head += [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(block)}"]).encode() + END + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response's segments."""
    name = lambda page: f"urn:page:{'' if page is None else page}:{digest}"
    about = {
        "WARC_Target_URI": " ".join((url or "").split()) or None,
        "WARC_Payload_Digest": f"sha256:{digest}",
        "Page_ID": page_id,
    }
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        about |= {"WARC_Refers_To": f"<{name(refers_to)}>", "Refers_To_Page_ID": refers_to}
        yield _record("revisit", name(page_id), status + f"Content-Length: {len(payload)}".encode() + END, **about)
        return
    if len(payload) <= CHUNK_BYTES:
        block = status + f"Content-Length: {len(payload)}".encode() + END + payload
    else:
        cuts = range(0, len(payload), CHUNK_BYTES)
        chunks = [b"%x\r\n%b\r\n" % (len(c), c) for c in (payload[i : i + CHUNK_BYTES] for i in cuts)]
        block = status + b"Transfer-Encoding: chunked" + END + b"".join(chunks) + b"0" + END
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    for number, part in enumerate(parts, 1):
        segment = {} if len(parts) == 1 else {"WARC_Segment_Number": number}
        if number == 1:
            yield _record("response", name(page_id), part, **about, **segment)
        else:
            total = len(block) if number == len(parts) else None
            segment |= {"WARC_Segment_Origin_ID": f"<{name(page_id)}>", "WARC_Segment_Total_Length": total}
            yield _record("continuation", f"{name(page_id)}:{number}", part, **segment)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every page as compressed archives in a new folder.

    A null html is an empty payload. Of equal payloads of at least 100 bytes
    the page with the smallest id is the response. Rows with equal ids and
    payloads are responses alike. The records end in two line ends, which
    Spark's text writer puts between them.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    large = pages.where(F.octet_length("payload") >= SMALLEST_REVISIT)
    repeated = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("refers_to")
    pages = pages.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = zip(*(column.to_pylist() for column in batch.slice(start, 256).columns))
                found = [record for row in rows for record in page_records(*row)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])

    lines = pages.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    options = {"lineSep": END.decode(), "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    lines.write.options(**options).text(path)


def parse_records(raw: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of an archive."""
    at = 0
    while at < len(raw):
        stop = raw.index(END, at)
        lines = raw[at:stop].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = stop + len(END)
        at = start + int(fields["content-length"])
        yield fields, raw[start:at]
        if raw[at : at + len(END)] != END:
            raise ValueError(f"the record before byte {at} does not end there")
        at += len(END)


def _row(fields: dict[str, str], block: bytes) -> dict[str, object]:
    number = lambda name: int(fields[name]) if name in fields else None
    digest = fields.get("warc-payload-digest")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
        "number": number("warc-segment-number"),
        "total": number("warc-segment-total-length"),
        "record_type": fields["warc-type"],
        "page_id": number("page-id"),
        "url": fields.get("warc-target-uri"),
        "payload_digest": digest and digest.removeprefix("sha256:"),
        "refers_to": number("refers-to-page-id"),
        "payload_bytes": int(http_headers(block)[0]["content-length"]) if revisit else None,
        "block": None if revisit else block,
    }


def http_headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields of a response, by lower-case name, and what follows them."""
    head, _, body = block.partition(END)
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}, body


def http_payload(block: bytes) -> bytes:
    """The payload of a response, without chunked framing."""
    fields, body = http_headers(block)
    if fields.get("transfer-encoding") != "chunked":
        return body
    parts, at = [], 0
    while True:
        stop = body.index(b"\r\n", at)
        size = int(body[at:stop].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[stop + 2 : stop + 2 + size])
        at = stop + 4 + size


def join_segments(segments: list[dict]) -> bytes:
    """The block of a record from its segments in any order; fails if one is missing or the length is wrong."""
    by_number = {s["number"]: s for s in segments}
    if sorted(by_number) != list(range(1, len(by_number) + 1)):
        raise ValueError(f"segments {sorted(by_number)} are not complete")
    block = b"".join(by_number[n]["block"] for n in sorted(by_number))
    if by_number[len(by_number)]["total"] != len(block):
        raise ValueError(f"segments of {len(block)} bytes in place of {by_number[len(by_number)]['total']}")
    return block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response and revisit: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``,
    ``payload_bytes`` and ``payload_digest``; a revisit's payload is null, its size and digest are those recorded.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                raw, rows = zlib.decompress(content.as_buffer(), 31), []
                for fields, block in parse_records(raw):
                    rows.append(_row(fields, block))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    @F.arrow_udf("binary")
    def payload(blocks: pa.Array) -> pa.Array:
        return pa.array([None if b is None else http_payload(b) for b in blocks.to_pylist()], pa.binary())

    @F.arrow_udf("binary")
    def joined(segments: pa.Array) -> pa.Array:
        return pa.array([join_segments(s) for s in segments.to_pylist()], pa.binary())

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    found = files.select("content").mapInArrow(records, RECORD)
    about = ["record_type", "page_id", "url", "payload_digest", "refers_to", "payload_bytes"]
    # Rows with equal ids and payloads share a record id; each has a first segment.
    cut = found.where("number is not null").groupBy("record_id").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in about if c != "record_type"],
        F.collect_list(F.struct("number", "total", "block")).alias("segments"),
        F.count(F.when(F.col("number") == 1, 1)).alias("copies"),
    )
    cut = cut.withColumns({"record_type": F.lit("response"), "block": joined("segments")})
    cut = cut.select(*about, "block", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")
    whole = found.where("number is null").select(*about, "block").unionByName(cut)
    whole = whole.withColumn("payload", payload("block"))
    return whole.select(
        "page_id", "url", "record_type", "refers_to", "payload",
        F.coalesce("payload_bytes", F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
    )


SCHEMA = pa.schema(
    [
        ("record_id", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("record_type", pa.string()),
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("block", pa.binary()),
    ]
)
