"""Web archives in which repeated payloads are stored once.

Of the pages with one payload, the one with the largest id keeps it as a ``response``
record; the others become ``revisit`` records that refer to it.  Which page that is
follows from page headers alone, grouped by payload digest.  The archives are WARC 1.1
files, gzip-compressed, written by Spark's text writer, and read back record by record
by their declared lengths.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.session import materialize

_LINE = "\r\n"
_HTTP = f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}{_LINE}"
_RECORDS = "record_id string, record_type string, page_id long, refers_to_record string, payload_digest string, payload_bytes long, payload binary"


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``pages`` (page_id, url, html) with payload_digest, payload_bytes and refers_to.

    refers_to is the page that keeps the payload, NULL for pages that keep their own:
    those below ``min_bytes``, and all rows that hold the largest id, repeated ones too.
    Rows without an id refer to a page that has one, if there is any.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    headed = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.sha1(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    headers = materialize(headed.select("payload_digest", "page_id", "payload_bytes").where(F.col("payload_bytes") >= min_bytes), "page-headers").drop("payload_bytes")
    originals = headers.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = headers.distinct().join(originals, "payload_digest").where(~F.col("refers_to").eqNullSafe(F.col("page_id")))
    # Payloads meet their references by page as well, so that the many pages of one payload spread out.
    same = headed["page_id"].eqNullSafe(revisits["page_id"]) & (headed["payload_digest"] == revisits["payload_digest"])
    return headed.join(revisits, same, "left").select(headed["*"], revisits["refers_to"])


def write_archives(resolved: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Writes a record with fresh headers for each row of ``resolve_revisits`` into new files under ``path``."""

    def record_id(page, digest):
        h = F.md5(F.concat_ws(" ", F.coalesce(page.cast("string"), F.lit("none")), digest))
        cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "html"))
    target = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"))
    lines = [
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col("page_id"), F.col("payload_digest"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", target),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, header("WARC-Refers-To", record_id(F.col("refers_to"), F.col("payload_digest")))),
        header("X-Page-ID", F.col("page_id")),
        F.lit("Content-Type: application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block)),
    ]
    record = F.concat(F.concat_ws(_LINE, *lines), F.lit(_LINE * 2), block)
    writer = resolved.select(record.alias("value")).write.option("lineSep", _LINE * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def unpacked(data: memoryview, piece: int = 1 << 20) -> Iterator[bytes]:
    """A gzip file's content in pieces of at most ``piece`` bytes."""
    machine = zlib.decompressobj(31)
    for at in range(0, len(data), piece):
        part = machine.decompress(data[at : at + piece], piece)
        while part:
            yield part
            part = machine.decompress(machine.unconsumed_tail, piece)


def parse_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, by lower-case name, and the block of each record of an archive; holds one record at a time."""
    pieces, held = iter(pieces), bytearray()

    def fill(least: int) -> bool:
        while len(held) < least:
            part = next(pieces, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while fill(1):
        end = held.find(b"\r\n\r\n")
        while end < 0:
            if not fill(len(held) + 1):
                raise ValueError("an archive ends inside a record")
            end = held.find(b"\r\n\r\n")
        version, *lines = held[:end].decode("utf-8", "replace").split(_LINE)
        if not version.startswith("WARC/"):
            raise ValueError("an archive holds something that is no record")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        stop = end + 4 + int(headers["content-length"])
        if not fill(stop):
            raise ValueError("an archive ends inside a record")
        yield headers, bytes(held[end + 4 : stop])
        fill(stop + 4)
        del held[: stop + 4]


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record under ``path``; digest and size are those of the payload found in the file.

    Revisit records hold no payload: theirs are the declared digest, and NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _RECORDS.split(", ")]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                for headers, block in parse_records(unpacked(memoryview(content.as_buffer()))):
                    kind, page = headers["warc-type"], headers.get("x-page-id")
                    digest, size, payload = headers["warc-payload-digest"].partition(":")[2], None, None
                    if kind == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
                    rows.append((headers["warc-record-id"], kind, int(page) if page else None, headers.get("warc-refers-to"), digest, size, payload if payloads else None))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(run, _RECORDS)


def follow_revisits(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) per record, revisits joined to their responses."""
    originals = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_record"))
    originals = originals.agg(F.first("page_id").alias("refers_to"), F.first("payload_bytes").alias("original_bytes"))
    revisits = records.where("record_type = 'revisit'").join(originals, "refers_to_record", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kept = records.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
    return kept.select(columns).union(revisits.withColumn("payload_bytes", F.col("original_bytes")).select(columns))
