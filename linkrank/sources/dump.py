"""Multi-line revision dumps: tagged lines, records and typed revisions.

A dump is a sequence of records.  A record starts at a line whose first
token is exactly ``REVISION`` and runs to the next such line; only its
header and its first ``MAIN`` line matter::

    REVISION <article_id> <rev_id> <title> <timestamp> <user> <user_id>
    CATEGORY ...
    MAIN <link> <link> ...
    ...

Lines arrive as ``(source_file, line_no, line)``, from a Parquet table of
lines or from ``sources.text.read_text_lines``.  Assigning each ``MAIN``
line to its record is a running maximum of header line numbers within a
file.  A window over a whole file would put a file (possibly a third of the
dump) into one task, so the file is cut into blocks of ``block_lines``
lines: each block computes its own running maximum, and a small table with
one row per block carries the last header of all earlier blocks forward.
Records that straddle a block or a file split are therefore never lost.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.numbers import parse_int64
from linkrank.functions.timestamps import parse_iso_ms
from linkrank.functions.tokens import single_whitespace_split, whitespace_tokens

# Lines per block when assigning lines to records; any value gives the same
# records, it only bounds the rows one window task sees.
DEFAULT_BLOCK_LINES = 1 << 16

# A tag is the first token, exactly, at the very start of the line.
TAGS = ("REVISION", "MAIN")


def line_tag(line, tags=TAGS) -> F.Column:
    """A line's tag if it is one of ``tags``, else an empty text."""
    return F.regexp_extract(line, rf"^({'|'.join(tags)})(\s|$)", 1)


def strip_cr(line) -> F.Column:
    """A line without its trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, "\r$", "")


def tagged_lines(lines: DataFrame, tags=TAGS) -> DataFrame:
    """Keep lines tagged ``REVISION`` or ``MAIN`` (or others, by name) with their tag.

    The tag must be the line's first token with no indentation and be
    followed by white space or the end of the line; ``REVISIONS`` and
    ``MAINLY`` do not match.  The trailing ``\\r`` of CRLF files is removed.
    """
    text = strip_cr(F.col("line"))
    # A cheap prefix test first, so the regular expressions only run on the
    # few lines that can be tags (and the scan can use it as a pushed filter).
    maybe = reduce(or_, (F.col("line").startswith(tag) for tag in tags))
    return (lines.where(maybe).withColumn("line", text)
            .withColumn("tag", line_tag("line", tags))
            .where(F.col("tag") != ""))


def assign_records(tagged: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Add ``record_no``: the line number of the header a tagged line belongs to.

    Lines before a file's first header get NULL.  The per-block carry is
    derived from the windowed rows themselves, so both branches share one
    shuffle of the lines.
    """
    header_no = F.when(F.col("tag") == "REVISION", F.col("line_no"))
    blocked = tagged.withColumn("block", F.floor(F.col("line_no") / F.lit(block_lines)))
    in_block = Window.partitionBy("source_file", "block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = blocked.withColumn("local_header", F.max(header_no).over(in_block))
    last_per_block = local.groupBy("source_file", "block").agg(
        F.max("local_header").alias("last_header"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = last_per_block.select(
        "source_file", "block", F.max("last_header").over(earlier).alias("carried_header"))
    return (local.join(carry, ["source_file", "block"])
            .withColumn("record_no", F.coalesce("local_header", "carried_header"))
            .drop("block", "local_header", "carried_header"))


def revision_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                     with_main_count: bool = False) -> DataFrame:
    """One row per record: ``source_file, line_no, header, main``.

    ``main`` is the record's first ``MAIN`` line, whole, or NULL if it has
    none.  Records written twice give two rows.  With ``with_main_count``
    the number of ``MAIN`` lines is added as ``n_main``.
    """
    tagged = tagged_lines(lines.select("source_file", "line_no", "line"))
    headers = tagged.where(F.col("tag") == "REVISION").select(
        "source_file", "line_no", F.col("line").alias("header"))
    assigned = assign_records(tagged, block_lines)
    mains = (assigned.where((F.col("tag") == "MAIN") & F.col("record_no").isNotNull())
             .groupBy("source_file", F.col("record_no").alias("line_no"))
             .agg(F.min(F.struct("line_no", "line")).alias("first_main"),
                  F.count("*").alias("n_main")))
    records = headers.join(mains, ["source_file", "line_no"], "left").select(
        "source_file", "line_no", "header", F.col("first_main.line").alias("main"),
        F.coalesce("n_main", F.lit(0)).alias("n_main"))
    return records if with_main_count else records.drop("n_main")


def header_fields(records: DataFrame) -> DataFrame:
    """Add ``header_tokens``, ``rev_id``, ``title``, ``ts_text`` and ``ts_ms``.

    The header is split on each single white-space character, so empty
    tokens count as positions; token 2 is the revision id, 3 the title and
    4 the edit time.
    """
    toks = single_whitespace_split(F.col("header"))
    return (records.withColumn("header_tokens", toks)
            .withColumn("rev_id", parse_int64(F.get("header_tokens", 2)))
            .withColumn("title", F.get("header_tokens", 3))
            .withColumn("ts_text", F.get("header_tokens", 4))
            .withColumn("ts_ms", parse_iso_ms(F.col("ts_text"))))


def categorised_revisions(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Typed revisions with their categories: ``title, rev_id, ts_ms, links, categories``.

    Records as in ``parse_revision_dump``.  ``categories`` are the tokens of the
    record's first ``CATEGORY`` line, repeats kept, and empty without one.  The
    header and both lines of a record meet in one grouping.
    """
    assigned = assign_records(tagged_lines(lines.select("source_file", "line_no", "line"), (*TAGS, "CATEGORY")), block_lines)
    first = lambda tag: F.min(F.when(F.col("tag") == tag, F.struct("line_no", "line")))["line"]
    records = assigned.where("record_no is not null").groupBy("source_file", "record_no").agg(
        first("REVISION").alias("header"), first("MAIN").alias("main"), first("CATEGORY").alias("category"))
    return header_fields(records).where((F.size("header_tokens") >= 5) & F.col("main").isNotNull()).select(
        "title", "rev_id", "ts_ms", main_links(F.col("main")).alias("links"),
        F.coalesce(main_links(F.col("category")), F.array().cast("array<string>")).alias("categories"))


def main_links(main) -> F.Column:
    """The non-empty white-space tokens after a line's tag."""
    toks = whitespace_tokens(main)
    return F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))


def parse_revision_dump(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Typed revisions from dump lines.

    Records with fewer than five header tokens or without a ``MAIN`` line
    are dropped; bad times stay as NULL ``ts_ms``.  Columns:
    ``source_file, line_no, rev_id, title, ts_ms, links`` (links in order,
    repeats and self-links kept, empty for a bare ``MAIN``).
    """
    recs = header_fields(revision_records(lines, block_lines))
    return (recs.where((F.size("header_tokens") >= 5) & F.col("main").isNotNull())
            .select("source_file", "line_no", "rev_id", "title", "ts_ms",
                    main_links(F.col("main")).alias("links")))


def quarantine_reasons(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Records the rank job cannot use, with the first reason that applies.

    Reasons in order: ``orphan_lines`` (lines before a file's first header,
    one pseudo-record per file at its first line), ``short_header``,
    ``no_main``, ``bad_timestamp``, ``not_positive`` and ``extra_main``.
    Columns: ``source_file, line_no, reason``.
    """
    base = lines.select("source_file", "line_no", "line")
    recs = header_fields(revision_records(base, block_lines, with_main_count=True))
    reason = (F.when(F.size("header_tokens") < 5, "short_header")
              .when(F.col("n_main") == 0, "no_main")
              .when(F.col("ts_ms").isNull(), "bad_timestamp")
              .when(F.col("ts_ms") <= 0, "not_positive")
              .when(F.col("n_main") > 1, "extra_main"))
    bad_records = recs.select("source_file", "line_no", reason.alias("reason")).where(
        F.col("reason").isNotNull())
    is_header = line_tag(strip_cr(F.col("line"))) == "REVISION"
    per_file = base.groupBy("source_file").agg(
        F.min("line_no").alias("first_line"),
        F.min(F.when(is_header, F.col("line_no"))).alias("first_header"))
    orphans = per_file.where(
        F.col("first_header").isNull() | (F.col("first_line") < F.col("first_header"))
    ).select("source_file", F.col("first_line").alias("line_no"),
             F.lit("orphan_lines").alias("reason"))
    return bad_records.unionByName(orphans)


def record_text(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every line with the record it belongs to (``record_no``, NULL before the first header)."""
    base = lines.select("source_file", "line_no", "line").withColumn(
        "tag", F.when(line_tag(strip_cr(F.col("line"))) == "REVISION",
                      F.lit("REVISION")).otherwise(F.lit("")))
    return assign_records(base, block_lines)
