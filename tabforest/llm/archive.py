"""Web pages in WARC files, in records of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of payload in one record; longer payloads go on in continuation records.
SEGMENT_BYTES = 1 << 20
# Shorter payloads are written out each time.
REVISITED_BYTES = 100
LINE = "\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one WARC record per page into gzip files under ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is a response and the others are revisits of it, without a
    payload; all others are responses.  Payloads over ``segment_bytes`` are
    cut into a chain of continuation records, each with the digest of the
    payload up to its end, so no task holds more of a record than one
    segment besides the page itself.

    Null payloads are empty and null URLs are left out.  A repeated row with
    the smallest id is a response each time.  Pages without an id keep an
    empty one and are never referred to.
    """
    archive = f"<urn:uuid:{uuid.uuid4()}>"
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"),
                        F.coalesce(payload_column, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    equal = (rows.where(F.octet_length("payload") >= REVISITED_BYTES).groupBy("digest")
             .agg(F.min("page").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = rows.join(equal, "digest", "left").withColumn("original", F.expr("nullif(original, page)"))
    # the writer ends each value with a line break, the last of the two that end a record
    (linked.select("page", "url", "payload", "digest", "original").mapInArrow(_records(archive, segment_bytes), "value string")
     .write.text(path, compression="gzip", lineSep=LINE))


def _records(archive: str, segment_bytes: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, url, payload, digest, original in zip(*batch.columns, strict=True):
                page = "" if page.as_py() is None else page
                head = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{page}:1>",
                        "WARC-Target-URI": "".join((url.as_py() or "").split()),
                        "WARC-Payload-Digest": f"sha256:{digest}"}
                whole = memoryview(payload.as_buffer())
                if original.as_py() is not None:
                    head |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{original}:1>",
                             "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                             "Revisited-Length": str(len(whole))}
                    yield _record(archive, head, "")
                    continue
                cuts = segment_ends(whole, segment_bytes)
                running, begin = sha256(), 0
                for number, end in enumerate(cuts, 1):
                    running.update(whole[begin:end])
                    text = str(whole[begin:end], "utf-8")
                    if len(cuts) > 1:
                        head |= {"WARC-Segment-Number": str(number), "Running-Digest": f"sha256:{running.hexdigest()}"}
                        if number > 1:
                            head |= {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": f"<urn:page:{page}:1>",
                                     "WARC-Record-ID": f"<urn:page:{page}:{number}>"}
                        if number == len(cuts):
                            head["WARC-Segment-Total-Length"] = str(len(_HTTP) + len(whole))
                    yield _record(archive, head, text if number > 1 else _HTTP + text)
                    begin = end
    return write


def segment_ends(payload: memoryview, size: int) -> list[int]:
    """Where to cut UTF-8 bytes so that no part is longer than ``size`` and no character is split."""
    ends, at = [], 0
    while len(payload) - at > size:
        end = at + size
        while end > at + 1 and payload[end] & 0xC0 == 0x80:
            end -= 1
        ends.append(end)
        at = end
    return [*ends, len(payload)]


def _record(archive: str, head: dict[str, str], block: str) -> pa.RecordBatch:
    lines = ["WARC/1.1", f"WARC-Warcinfo-ID: {archive}", *(f"{name}: {value}" for name, value in head.items() if value),
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block.encode())}", "", block, ""]
    return pa.record_batch({"value": [LINE.join(lines)]})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``, one row for each segment.

    Records are told apart by their first two lines, the second of which
    names the archive by an identifier that no payload can hold.  Returns the
    page id, the segment's number and the number of the last (null but in the
    last), the record type, the page referred to, the payload's segment, and
    what the record says of the whole payload's length and digest.
    """
    first = spark.read.text(path).where(F.col("value").startswith("WARC-Warcinfo-ID: ")).first()
    if not first:
        return spark.createDataFrame([], _SEGMENTS)
    boundary = LINE.join(["WARC/1.1", first[0].strip(), ""])
    return spark.read.text(path, lineSep=boundary).where("value != ''").mapInArrow(_segments, _SEGMENTS)


_SEGMENTS = ("page_id long, segment int, segmented boolean, record_type string, refers_to long, payload string, "
             "revisited_length long, digest string, running_digest string")
_ARROW = pa.schema([("page_id", pa.int64()), ("segment", pa.int32()), ("segmented", pa.bool_()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload", pa.string()), ("revisited_length", pa.int64()),
                    ("digest", pa.string()), ("running_digest", pa.string())])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch["value"]:
            top, _, block = value.as_py().partition(LINE * 2)
            head = dict(line.split(": ", 1) for line in top.split(LINE))
            block = block.removesuffix(LINE * 2)
            if len(block.encode()) != int(head["Content-Length"]):
                raise ValueError(f"record {head['WARC-Record-ID']} is not as long as it says")
            page, number = head["WARC-Record-ID"][10:-1].split(":")
            refers = head.get("WARC-Refers-To", "<urn:page::1>")[10:-1].split(":")[0]
            rows.append({
                "page_id": int(page) if page else None, "segment": int(number), "segmented": "WARC-Segment-Number" in head,
                "record_type": head["WARC-Type"], "refers_to": int(refers) if refers else None,
                "payload": block.removeprefix(_HTTP) if number == "1" else block,
                "revisited_length": int(head["Revisited-Length"]) if "Revisited-Length" in head else None,
                "digest": head["WARC-Payload-Digest"].removeprefix("sha256:"),
                "running_digest": head.get("Running-Digest", "").removeprefix("sha256:") or None})
            if sum(len(row["payload"]) for row in rows[-1:]) > SEGMENT_BYTES // 2 or len(rows) == 256:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


def archived_payloads(segments: DataFrame) -> DataFrame:
    """One row per archived page, with the length and the digest of its payload as read back.

    Payloads in one record are digested where they are read.  The segments of
    longer ones are sorted by number and digested one after another; each
    running digest must agree with the archive.  Revisits have the length and
    digest of what they refer to.
    """
    single = segments.where("not segmented").select(
        "page_id", F.coalesce("revisited_length", F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", "refers_to")
    chained = (segments.where("segmented").select("page_id", "digest", "segment", "payload", "running_digest")
               .repartition("page_id", "digest").sortWithinPartitions("page_id", "digest", "segment"))
    return single.union(chained.mapInArrow(_joined, single.schema))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    last = None
    for batch in batches:
        for page, digest, number, payload, expected in zip(*batch.columns, strict=True):
            if number != last:  # else the same segment of a repeated page
                if number.as_py() == 1:
                    running, length = sha256(), 0
                running.update(payload.as_buffer())
                length += len(payload.as_buffer())
                last = number
            if running.hexdigest() != expected.as_py():
                raise ValueError(f"segment {number} of page {page} differs from its digest")
            if expected.as_py() == digest.as_py():
                row = [page.as_py(), length, running.hexdigest(), "response", None]
                yield pa.record_batch([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)
