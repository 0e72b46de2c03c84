"""The link graph at a cutoff and reports over it.

A graph is one row per current page, ``title, links``, with the links
cleaned by the exact rule (default) or the substring rule.  Its edges are
``src, dst, pos``.  Reports that combine pages and link targets (in-degree,
red links, mutual links) are single aggregations over a union of the two,
never self-joins, so they stay one shuffle even for heavily linked pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.links import exact_links, substring_links
from linkrank.operators.feed import one_row_per_revision, snapshot_candidates
from linkrank.operators.sequence import with_neighbours, with_slices
from linkrank.operators.snapshot import latest_revision

DEDUP_RULES = ("exact", "substring")

GRAPH_STATS_COLUMNS = ["n_revisions", "n_before", "n_at_cutoff", "n_bad_time", "n_pages",
                       "n_tied", "n_empty", "n_self", "n_repeats", "n_edges", "n_vertices"]

# Width of the time slices used to window a busy page's history (one week).
HISTORY_BUCKET_MS = 604_800_000


def clean_links(links, title, ts_ms, dedup: str = "exact") -> F.Column:
    """Cleaned links by rule name: ``exact`` or ``substring``."""
    if dedup == "exact":
        return exact_links(links, title)
    if dedup == "substring":
        return substring_links(links, title, ts_ms)
    raise ValueError(f"unknown dedup rule {dedup!r}; use one of {DEDUP_RULES}")


def link_graph(snapshot: DataFrame, dedup: str = "exact") -> DataFrame:
    """``title, rev_id, ts_ms, links`` with cleaned links, from a snapshot."""
    return snapshot.withColumn("links", clean_links("links", "title", "ts_ms", dedup))


def graph_as_of(revisions: DataFrame, cutoff_ms: int | None, dedup: str = "exact") -> DataFrame:
    """The cleaned graph of current pages at a cutoff (``None``: whole history)."""
    return link_graph(latest_revision(revisions, cutoff_ms), dedup)


def edge_list(graph: DataFrame) -> DataFrame:
    """``src, dst, pos``: one row per cleaned link, ``pos`` 1-based."""
    return graph.select(F.col("title").alias("src"),
                        F.posexplode("links").alias("pos", "dst")).select(
        "src", "dst", (F.col("pos") + 1).cast("int").alias("pos"))


def out_degrees(snapshot: DataFrame) -> DataFrame:
    """``title, out_degree, literal_degree`` (substring rule plus the phantom link)."""
    return snapshot.select(
        "title",
        F.size(exact_links("links", "title")).alias("out_degree"),
        (F.size(substring_links("links", "title", "ts_ms")) + 1).alias("literal_degree"))


def _pages_and_targets(graph: DataFrame) -> DataFrame:
    """``title, e, page``: a row for each page and one for each of its links, in one pass."""
    row = lambda title, e, page: F.struct(title.alias("title"), F.lit(e).alias("e"), F.lit(page).alias("page"))
    return graph.select(F.inline(F.concat(
        F.array(row(F.col("title"), 0, 1)), F.transform("links", lambda link: row(link, 1, 0)))))


def in_degrees(graph: DataFrame) -> DataFrame:
    """``title, in_degree, has_revision`` for every page and link target."""
    return _pages_and_targets(graph).groupBy("title").agg(
        F.sum("e").cast("bigint").alias("in_degree"),
        (F.max("page") == 1).alias("has_revision"))


def red_links(graph: DataFrame) -> DataFrame:
    """Link targets without a current revision: ``title, n_sources``."""
    agg = _pages_and_targets(graph).groupBy("title").agg(
        F.sum("e").cast("bigint").alias("n_sources"), F.max("page").alias("page"))
    return agg.where(F.col("page") == 0).select("title", "n_sources")


def dangling_pages(snapshot: DataFrame) -> DataFrame:
    """Current pages with no link left after removing self-links."""
    return snapshot.where(F.size(F.array_remove("links", F.col("title"))) == 0).select(
        "title", "rev_id", "ts_ms",
        F.array_contains("links", F.col("title")).alias("had_self_link"))


def mutual_links(graph: DataFrame) -> DataFrame:
    """Unordered pairs of pages linking to each other, ``page_a < page_b``."""
    e = edge_list(graph)
    pairs = e.select(F.least("src", "dst").alias("page_a"),
                     F.greatest("src", "dst").alias("page_b"))
    return pairs.groupBy("page_a", "page_b").count().where(F.col("count") == 2).drop("count")


def history_bucket() -> F.Column:
    """The time slice of an edit, by which a page's history is cut into tasks."""
    return F.floor(F.col("ts_ms") / F.lit(HISTORY_BUCKET_MS))


def counted_revisions(revisions: DataFrame, *ties: str) -> DataFrame:
    """``title, ts_ms, link_set, slice`` and ``ties`` of the revisions that were ever current.

    Of a page's candidates at one time, the one with the greatest ``rev_id``,
    then links, then ``ties`` counts.  The rows lie as ``with_neighbours`` needs them.
    """
    cand = snapshot_candidates(revisions).select("title", "ts_ms", "rev_id", "links", *ties)
    sliced = with_slices(cand, "title", history_bucket())
    later = F.lead("ts_ms").over(Window.partitionBy("title", "slice").orderBy("ts_ms", "rev_id", "links", *ties))
    last = sliced.withColumn("later", later).where(F.col("later").isNull() | (F.col("later") > F.col("ts_ms")))
    return last.select("title", "ts_ms", "slice", *ties, exact_links("links", "title").alias("link_set"))


def link_churn(revisions: DataFrame) -> DataFrame:
    """Links added and removed by each revision against the page's previous one.

    Candidates have a valid time and a link line; redelivered rows are one
    revision (latest ``ingested_at``, then greatest links).  Link sets drop
    self-links and repeats.  The first revision compares to the empty set.
    """
    cand = snapshot_candidates(revisions)
    revs = one_row_per_revision(cand).select("title", "rev_id", "ts_ms", exact_links("links", "title").alias("link_set"))
    seq = with_neighbours(with_slices(revs, "title", history_bucket(), cand), "title", ["ts_ms", "rev_id"],
                          ["link_set"], nxt=False)
    prev_set = F.coalesce(F.col("prev.link_set"), F.array().cast("array<string>"))
    return seq.select(
        "title", "rev_id", "ts_ms",
        F.size(F.array_except("link_set", prev_set)).alias("n_added"),
        F.size(F.array_except(prev_set, "link_set")).alias("n_removed"))


def link_intervals(revisions: DataFrame) -> DataFrame:
    """Edges over all time with validity intervals ``[from_ms, to_ms)``.

    Per title, candidate revisions (valid time, link line) sharing a
    ``ts_ms`` collapse to the greatest
    ``(rev_id, links)``; each is current until the next one's time.  A row
    is a maximal run of consecutive revisions of ``src`` that link to
    ``dst``; ``to_ms`` is NULL while the run lasts.  The edges at cutoff
    ``c`` are those with ``from_ms < c`` and ``to_ms`` NULL or ``>= c``.
    """
    seq = with_neighbours(counted_revisions(revisions), "title", ["ts_ms"], ["link_set"])
    near = lambda side: F.coalesce(f"{side}.link_set", F.array().cast("array<string>"))
    page = [F.col("title").alias("src"), "ts_ms", F.col("next.ts_ms").alias("to_ms")]
    starts, ends = F.array_except("link_set", near("prev")), F.array_except("link_set", near("next"))
    # A run of one revision is complete in that revision's row.
    short = seq.select(*page, F.explode(F.array_intersect(starts, ends)).alias("dst"))
    # Of longer runs, the first and the last revision have an event each.  These
    # alternate per (src, dst), so a run's end is the event right after its start.
    event = lambda kind: lambda link: F.struct(link.alias("dst"), F.lit(kind).alias("kind"))
    events = seq.select(*page, F.inline(F.concat(F.transform(F.array_except(starts, ends), event(0)),
                                                 F.transform(F.array_except(ends, starts), event(1)))))
    end = F.lead("to_ms").over(Window.partitionBy("src", "dst").orderBy("ts_ms"))
    long = events.withColumn("to_ms", end).where(F.col("kind") == 0)
    return short.unionByName(long.drop("kind")).select("src", "dst", F.col("ts_ms").alias("from_ms"), "to_ms")


def graph_stats(revisions: DataFrame, cutoff_ms: int) -> DataFrame:
    """One-row summary of the feed, snapshot and graph at a cutoff.

    Three aggregates, each over one scan of the feed: its revisions, ties
    between current revisions, and the graph.  They are stacked as
    ``(name, value)`` rows and turned into one row by a final aggregation, so
    no part is joined to another.
    """
    rid = F.col("rev_id")
    ts = F.col("ts_ms")
    feed = revisions.agg(
        F.countDistinct(rid).alias("n_revisions"),
        F.countDistinct(F.when((ts > 0) & (ts < cutoff_ms), rid)).alias("n_before"),
        F.countDistinct(F.when(ts == cutoff_ms, rid)).alias("n_at_cutoff"),
        F.countDistinct(F.when(ts.isNull() | (ts <= 0), rid)).alias("n_bad_time"))
    cand = snapshot_candidates(revisions).where(ts < F.lit(cutoff_ms))
    per_time = cand.groupBy("title", "ts_ms").agg(F.countDistinct(rid).alias("n_rev"))
    tied = per_time.groupBy("title").agg(F.max(F.struct("ts_ms", "n_rev")).alias("m")).agg(
        F.count(F.when(F.col("m.n_rev") >= 2, 1)).alias("n_tied"))
    snap = latest_revision(revisions, cutoff_ms)
    no_self = F.array_remove("links", F.col("title"))
    clean = F.array_distinct(no_self)
    # Every page carries its own counts, every link target zeros; one row per
    # title then gives the vertices as well.
    counts = {"n_pages": F.lit(1),
              "n_empty": (F.size(clean) == 0).cast("int"),
              "n_self": F.array_contains("links", F.col("title")).cast("int"),
              "n_repeats": F.size(no_self) - F.size(clean),
              "n_edges": F.size(clean)}
    page = F.struct("title", *[c.alias(n) for n, c in counts.items()])
    titles = snap.select(F.inline(F.concat(F.array(page), F.transform(clean, lambda link: F.struct(
        link.alias("title"), *[F.lit(0).alias(n) for n in counts])))))
    linked = titles.groupBy("title").agg(*[F.sum(n).alias(n) for n in counts]).agg(
        F.count("*").alias("n_vertices"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in counts])
    stacked = None
    for part in (feed, tied, linked):
        rows = part.select(F.inline(F.array(*[F.struct(
            F.lit(c).alias("name"), F.col(c).cast("bigint").alias("value")) for c in part.columns])))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n)
                         for n in GRAPH_STATS_COLUMNS])
