"""Web archives (WARC 1.1): writing pages and putting segmented records together again.

Writing.  Each page becomes a ``response`` record, or a ``revisit`` of the page
that already holds the same payload.  Payloads are framed in the chunks of
HTTP/1.1.  A record longer than ``segment_bytes`` is cut: the rest follows in
``continuation`` records, which name their origin and number themselves.  A
WARC record ends with two line breaks, which is also what Spark's text writer
puts between rows, so archives are written by Spark to any file system.

Reading.  Spark splits files at the records' version lines, so one archive can
be read by many tasks.  Only records
with segments are shuffled: they are grouped by their origin, ordered by number
and compared with their stated total length.  Then the chunks are taken apart.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.frames import by_batch, join_groups, written

EOL = "\r\n"
VERSION = "1.1"
VERSION_LINE = "WARC/{}" + EOL
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_BYTES = 8_192
SEGMENT_BYTES = 16_384
NUMBER_SYSTEM_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in base32, as archives state it; five hex digits make four letters."""
    sha1 = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha1, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), NUMBER_SYSTEM_32, BASE32)


def _pieces(data: Column, size: int) -> Column:
    """A binary value cut into pieces of ``size`` bytes; nothing for an empty one."""
    starts = F.when(F.octet_length(data) > 0, F.sequence(F.lit(1), F.octet_length(data), F.lit(size))).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(data, i, size))


def chunked(payload: Column) -> Column:
    """A text framed in HTTP chunks.

    A chunk also ends inside every text that looks like a record's first line,
    so none is found in a payload when the archive is read.
    """
    parts = F.when(F.contains(payload, F.lit("WARC/1")), F.split(payload, "(?<=WARC)(?=/1)")).otherwise(F.array(payload))
    chunks = F.flatten(F.transform(parts, lambda part: _pieces(part.cast("binary"), CHUNK_BYTES)))
    framed = F.transform(chunks, lambda c: F.concat(
        F.lower(F.hex(F.octet_length(c))), F.lit(EOL), c.cast("string"), F.lit(EOL)))
    return F.concat(F.array_join(framed, ""), F.lit("0" + EOL + EOL))


def choose_responses(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Which page holds each payload: ``page_id, payload_digest, refers_to``.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the
    largest ``page_id`` is the response (``refers_to`` null) and the others
    refer to it.  Shorter payloads are never shared.  Rows of one page and
    payload count once.
    """
    rows = pages.select("page_id", payload_digest(F.col("payload").cast("binary")).alias("payload_digest"),
                        (F.octet_length("payload") >= min_bytes).alias("shared")).distinct()
    rows = written(rows, "payloads")
    last = rows.where("shared").groupBy("payload_digest").agg(F.max("page_id").alias("last"), F.count("*").alias("size"))
    joined = join_groups(rows.where("shared"), last.where("size > 1"), "payload_digest")
    revisits = joined.where(~F.equal_null("page_id", "last")).select(
        F.col("page_id").alias("id"), F.col("payload_digest").alias("digest"), F.col("last").alias("refers_to"))
    return written(revisits, "revisits")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``page_id, url, html`` rows as compressed WARC files in a new folder, one record a row.

    The payload is the html in UTF-8; null counts as empty.  A null url is left
    out, white space in one is escaped.  Rows that repeat a page with the same
    payload are written again and read back as often.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    revisits = choose_responses(pages, min_bytes)
    rows = pages.withColumn("digest", payload_digest(F.col("payload").cast("binary")))
    rows = rows.join(revisits.withColumnRenamed("digest", "same"), F.equal_null("page_id", "id") & (
        F.col("digest") == F.col("same")), "left")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"),
                                 F.col("digest"), F.lit(">"))
    revisit = F.col("same").isNotNull()
    http = F.concat(F.lit(EOL.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                                    "Transfer-Encoding: chunked", "", ""])))
    block = F.when(revisit, http).otherwise(F.concat(http, chunked(F.col("payload")))).cast("binary")
    url = F.regexp_replace(F.regexp_replace("url", "\\s", "%20"), "WARC/", "WARC%2F")
    field = lambda key, value: F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit(EOL))
    optional = lambda key, value: F.coalesce(field(key, value), F.lit(""))
    cut = rows.withColumn("block", block).select(
        revisit.alias("revisit"), name(F.col("page_id")).alias("record_id"),
        F.when(revisit, name(F.col("refers_to"))).alias("refers_to"), "digest", url.alias("url"),
        F.octet_length("block").alias("total"), F.posexplode(_pieces(F.col("block"), segment_bytes)).alias("n", "segment"))
    n, many = F.col("n") + 1, F.col("total") > segment_bytes
    last = F.col("n") * segment_bytes + F.octet_length("segment") == F.col("total")
    head = F.when(n == 1, F.concat(
        field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.col("record_id")),
        optional("WARC-Refers-To", F.col("refers_to")),
        F.when(F.col("revisit"), field("WARC-Profile", F.lit(REVISIT_PROFILE))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        optional("WARC-Target-URI", F.col("url")))).otherwise(F.concat(
            field("WARC-Type", F.lit("continuation")),
            field("WARC-Record-ID", F.concat(F.expr("substring(record_id, 1, length(record_id) - 1)"), F.lit(":"), n,
                                             F.lit(">"))),
            field("WARC-Segment-Origin-ID", F.col("record_id"))))
    record = F.concat(
        F.lit(VERSION_LINE.format(VERSION)), head, F.when(many, field("WARC-Segment-Number", n)).otherwise(""),
        F.when(many & last, field("WARC-Segment-Total-Length", F.col("total"))).otherwise(""),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length("segment")), F.lit(EOL), F.col("segment").cast("string"))
    # Stronger compression takes most of the time to make files an eighth smaller.
    (cut.select(record.alias("value")).write.option("lineSep", EOL * 2).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").text(path))


def read_segments(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """The records of an archive as they stand in its files, with their headers and blocks."""
    # The separator must not overlap itself: Hadoop's reader misses one that starts inside another's beginning
    # where two of its buffers meet.  The line breaks before it thus stay with the previous record's block.
    lines = spark.read.option("lineSep", VERSION_LINE.format(version)).text(path).where("value <> ''")
    records = lines.select(F.col("value").cast("binary").alias("record"), F.concat(
        F.lit(EOL), F.substring_index("value", EOL * 2, 1), F.lit(EOL)).alias("head"))
    # Names of header fields are read in any letter case.
    field = lambda key: F.nullif(F.regexp_extract("head", rf"(?i)\r\n{key}:[ \t]*([^\r\n]*?)[ \t]*\r\n", 1), F.lit(""))
    number = lambda key: field(key).try_cast("bigint")
    return records.select(
        F.lower(field("WARC-Type")).alias("type"), field("WARC-Record-ID").alias("record_id"),
        field("WARC-Refers-To").alias("refers_to"), field("WARC-Target-URI").alias("url"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        field("WARC-Segment-Origin-ID").alias("origin"),
        number("WARC-Segment-Number").alias("n"), number("WARC-Segment-Total-Length").alias("total"),
        number("Content-Length").alias("length"), "record", "head",
    ).withColumn("block", F.expr("substring(record, octet_length(head) + 1, cast(length as int))")).drop("record", "head")


def dechunk(body: bytes) -> bytes | None:
    """The payload of a body in HTTP chunks; none if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end > 0 else -1
        except ValueError:
            size = -1
        at = end + 2 + size
        if size < 0 or body[at:at + 2] != b"\r\n" and size:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:at])
        at += 2


def payload_of(block: bytes, kind: str | None) -> bytes | None:
    """What a record holds, without HTTP headers and chunk framing; a revisit holds headers only."""
    if kind not in ("response", "request", "revisit"):
        return block
    if kind == "revisit":
        return b""
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunk(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body


def read_archives(spark: SparkSession, path: str, version: str = VERSION) -> DataFrame:
    """Read WARC files: ``record_id, type, refers_to, url, payload_digest, payload, problem``.

    Segments are put together, HTTP headers and chunk framing removed.  A
    revisit has an empty payload; see ``with_revisited``.  Records that cannot be read whole
    have no payload and a ``problem``: ``cut_short``, ``segments_missing`` (a
    number is missing, or the total length differs) or ``bad_chunks``.  A
    record of other tools is also cut short if it quotes the first line of another.  Files without records give no rows.
    """
    records = read_segments(spark, path, version)
    facts = ("type", "refers_to", "url", "payload_digest")
    short = F.col("length").isNull() | (F.octet_length("block") < F.col("length"))
    whole = records.where("n is null").select("record_id", *facts, "block", F.when(short, "cut_short").alias("problem"))
    # A record that was written several times has each of its segments as often.
    parts = records.where("n is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id"), "n").agg(
        F.count("*").alias("copies"), F.first("block").alias("block"), F.max("total").alias("total"),
        *[F.first(c, ignorenulls=True).alias(c) for c in facts])
    joined = parts.groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "block"))).alias("blocks"), F.max("total").alias("total"),
        F.max("n").alias("last"), F.min("copies").alias("copies"),
        *[F.min_by(c, "n").alias(c) for c in facts])
    block = F.array_join(F.transform("blocks", lambda part: part.block.cast("string")), "").cast("binary")
    joined = joined.withColumn("block", block).where("type <> 'continuation' or last > 1")
    broken = (F.size("blocks") != F.col("last")) | ~F.equal_null("total", F.octet_length("block").cast("bigint"))
    joined = joined.select("record_id", *facts, "block", F.when(broken, "segments_missing").alias("problem"),
                           F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")

    def make():
        def step(batch: pa.RecordBatch) -> dict:
            columns = {c: batch.column(c) for c in ("record_id", *facts)}
            payloads, problems = [], []
            for block, kind, problem in zip(*(batch.column(c).to_pylist() for c in ("block", "type", "problem"))):
                payload = None if problem else payload_of(block, kind)
                payloads.append(payload)
                problems.append(problem or ("bad_chunks" if payload is None else None))
            return columns | {"payload": payloads, "problem": problems}
        return step

    return by_batch(whole.unionByName(joined), make, "record_id string, type string, refers_to string, url string, "
                    "payload_digest string, payload binary, problem string")


def with_revisited(records: DataFrame) -> DataFrame:
    """Pages in archives: ``page_id, payload_bytes, payload_digest, record_type, refers_to, problem``.

    Length and digest are those of the full payload; a revisit takes its length
    from the page it refers to, and is a ``problem`` if that is missing.
    """
    page = lambda record_id: F.nullif(F.regexp_extract(record_id, "^<urn:page:(.*):[A-Z2-7]+>$", 1), F.lit(""))
    found = written(records.select(
        "record_id", "refers_to", F.octet_length("payload").cast("bigint").alias("payload_bytes"), "type", "problem",
        F.when(F.col("type") == "response", payload_digest(F.col("payload"))).otherwise(F.col("payload_digest"))
        .alias("payload_digest")), "records")
    revisits, others = found.where("type = 'revisit'"), found.where("type <> 'revisit'")
    sizes = others.select("record_id", "payload_bytes", F.lit(0).alias("size")).unionByName(revisits.select(
        F.col("refers_to").alias("record_id"), F.lit(None).cast("bigint").alias("payload_bytes"), F.lit(1).alias("size")))
    sizes = sizes.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("full_bytes"), F.sum("size").alias("size")).where("size > 0")
    revisits = join_groups(revisits, sizes, "refers_to").select(
        *[c for c in found.columns if c not in ("payload_bytes", "problem")], F.col("full_bytes").alias("payload_bytes"),
        F.when(F.col("full_bytes").isNull(), "response_missing").otherwise(F.col("problem")).alias("problem"))
    return others.unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"), "problem")
