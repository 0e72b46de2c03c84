"""Named queries over a data folder of Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` and returns a DataFrame.  Queries that must
write output (text sinks, jobs, tables) write to a fresh folder under the
session's checkpoint folder and return what they wrote.

The default cutoff is 2007-01-01T00:00:00Z and the default iteration count
is 10.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.links import exact_links, substring_links
from linkrank.functions.timestamps import format_iso_utc, parse_iso_ms, utc_day
from linkrank.functions.tokens import whitespace_tokens
from linkrank.operators import activity, categories, credit, graph, ranking, related, snapshot, traversal, words
from linkrank.operators.feed import before_cutoff, dedup_feed, with_ts_ms
from linkrank.plans import jobs
from linkrank.plans.quarantine import quarantine_dump
from linkrank.plans.requests import requested_ranks, validate_requests
from linkrank.plans.saved_steps import rank_dump_by_steps
from linkrank.plans.upsert import upsert_feed
from linkrank.session import scratch_path, written
from linkrank.sources import dump as dump_src
from linkrank.sources import rank_state as state_src
from linkrank.sources.tables import read_table
from linkrank.sources.word_counts import count_lines as word_count_lines

# 2007-01-01T00:00:00Z in epoch milliseconds.
CUTOFF_MS = 1167609600000
ITERATIONS = 10
START_PAGE = "Main_Harbour"


def revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The revision feed with parsed edit times."""
    return with_ts_ms(read_table(spark, folder, "revisions"))


def _graph(spark, folder, cutoff_ms=CUTOFF_MS, dedup="exact") -> DataFrame:
    revs = revisions(spark, folder).select("rev_id", "title", "ts_ms", "links")
    return graph.graph_as_of(revs, cutoff_ms, dedup)


# -- feed and time parsing -------------------------------------------------

def parse_timestamps(spark, folder):
    """Every feed row's ``ts_text`` as epoch ms (NULL when malformed)."""
    return revisions(spark, folder).select("rev_id", "ts_text", "ts_ms")


def format_timestamps(spark, folder):
    """Parsed edit instants rendered back as UTC ``...Z`` text."""
    revs = revisions(spark, folder).where(F.col("ts_ms").isNotNull())
    return revs.select("rev_id", "ts_ms", format_iso_utc(F.col("ts_ms")).alias("ts_utc")).distinct()


def timestamp_quality_report(spark, folder):
    """Feed rows by how their edit time parses."""
    return activity.timestamp_quality(revisions(spark, folder))


def revisions_before_cutoff(spark, folder):
    """Feed rows that count for the snapshot at the cutoff."""
    revs = revisions(spark, folder)
    return before_cutoff(revs, CUTOFF_MS).select("rev_id", "title", "ts_ms", "links")


def revisions_per_page(spark, folder):
    """Edit activity per page."""
    return activity.revisions_per_page(revisions(spark, folder))


def monthly_edit_counts(spark, folder):
    """Distinct revisions, pages and minor edits per UTC month."""
    return activity.monthly_edit_counts(revisions(spark, folder))


def clean_revision_links(spark, folder):
    """Every distinct revision's links cleaned by both rules."""
    revs = (read_table(spark, folder, "revisions")
            .select("rev_id", "title", "ts_text", "links")
            .where(F.col("links").isNotNull()).distinct()
            .withColumn("ts_ms", parse_iso_ms(F.col("ts_text"))))
    return revs.select("rev_id", "title", "ts_ms",
                       exact_links("links", "title").alias("exact_links"),
                       substring_links("links", "title", "ts_ms").alias("substring_links"))


# -- snapshots and graphs --------------------------------------------------

def latest_revision_as_of(spark, folder):
    """Each page's current revision at the cutoff."""
    revs = revisions(spark, folder).select("rev_id", "title", "ts_ms", "links")
    return snapshot.latest_revision(revs, CUTOFF_MS).select("title", "rev_id", "ts_ms", "links")


def link_graph_as_of(spark, folder):
    """The exact-rule edge list at the cutoff."""
    return graph.edge_list(_graph(spark, folder))


def link_graph_as_of_substring(spark, folder):
    """The substring-rule edge list at the cutoff."""
    return graph.edge_list(_graph(spark, folder, dedup="substring"))


def init_ranks(spark, folder):
    """Initial rank state: current pages, cleaned links, rank 1."""
    return _graph(spark, folder).select("title", "links", F.lit(1.0).alias("rank"))


def out_degree_as_of(spark, folder):
    """Out-degree of each current page under both rules."""
    revs = revisions(spark, folder).select("rev_id", "title", "ts_ms", "links")
    return graph.out_degrees(snapshot.latest_revision(revs, CUTOFF_MS))


def in_degree_as_of(spark, folder):
    """In-degree of every vertex at the cutoff."""
    return graph.in_degrees(_graph(spark, folder))


def red_links_as_of(spark, folder):
    """Linked titles without a current revision."""
    return graph.red_links(_graph(spark, folder))


def dangling_pages_as_of(spark, folder):
    """Current pages whose cleaned links are empty."""
    revs = revisions(spark, folder).select("rev_id", "title", "ts_ms", "links")
    return graph.dangling_pages(snapshot.latest_revision(revs, CUTOFF_MS))


def related_pages_as_of(spark, folder):
    """The ten pages most often linked together with each link target."""
    return related.related_pages(_graph(spark, folder))


def click_distance_as_of(spark, folder):
    """Links to follow from the main page to every other page."""
    return traversal.click_distances(_graph(spark, folder), START_PAGE)


def hubs_and_authorities_as_of(spark, folder):
    """Hub and authority scores of every page and link target after 20 steps."""
    return traversal.hubs_and_authorities(_graph(spark, folder))


def link_credit_by_editor(spark, folder):
    """Who added the links standing at the cutoff, and how much rank these pass on."""
    current = written(_graph(spark, folder).select("title", "links"), "graph")
    revs = revisions(spark, folder).select("rev_id", "title", "ts_ms", "links", "editor")
    return credit.link_credit(revs, current, ranking.pagerank(current, ITERATIONS), CUTOFF_MS)


def mutual_links_as_of(spark, folder):
    """Pairs of current pages linking to each other."""
    return graph.mutual_links(_graph(spark, folder))


def graph_stats_as_of(spark, folder):
    """One-row summary of the feed and graph at the cutoff."""
    return graph.graph_stats(revisions(spark, folder), CUTOFF_MS)


def link_intervals(spark, folder):
    """Edges with validity intervals over the whole history."""
    return graph.link_intervals(revisions(spark, folder))


def link_churn(spark, folder):
    """Links added and removed by each revision."""
    return graph.link_churn(revisions(spark, folder))


def approx_distinct_link_targets(spark, folder):
    """Estimated number of distinct link targets over all revisions."""
    revs = read_table(spark, folder, "revisions").where(F.col("links").isNotNull())
    return revs.select(F.explode("links").alias("dst")).agg(
        F.approx_count_distinct("dst", 0.01).cast("bigint").alias("n_targets_est"))


# -- ranking ----------------------------------------------------------------

def pagerank_as_of(spark, folder):
    """Ranks at the cutoff after ten iterations."""
    return ranking.pagerank(_graph(spark, folder), ITERATIONS)


def pagerank_step(spark, folder):
    """Ranks at the cutoff after one iteration."""
    return ranking.pagerank(_graph(spark, folder), 1)


def pagerank_literal(spark, folder):
    """The original job's numbers: substring rule and phantom link."""
    return ranking.pagerank(_graph(spark, folder, dedup="substring"), ITERATIONS,
                            phantom_link=True)


def rank_contributions(spark, folder):
    """Rank received in one step from rank 1 on every current page."""
    return ranking.contributions(_graph(spark, folder))


def reattach_adjacency(spark, folder):
    """Pages' links reunited with their inflow after one step."""
    g = _graph(spark, folder)
    return ranking.reattach(g, ranking.contributions(g))


def top_pages_as_of(spark, folder):
    """The hundred highest-ranked pages at the cutoff."""
    return words.top_k(pagerank_as_of(spark, folder), "rank", "title", 100)


def approx_rank_quantiles(spark, folder):
    """Approximate rank quantiles at the cutoff."""
    qs = [0.5, 0.9, 0.99, 0.999]
    ranks = pagerank_as_of(spark, folder)
    agg = ranks.agg(F.percentile_approx("rank", qs, 100000).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")


def pagerank_until_converged(spark, folder):
    """Ranks iterated until they stop moving."""
    return ranking.pagerank_until_converged(_graph(spark, folder))


def pagerank_normalized(spark, folder):
    """Probability-style ranks summing to one."""
    return ranking.pagerank_normalized(_graph(spark, folder), 30)


def _ranks_at(spark, folder, cutoffs, iterations=ITERATIONS):
    revs = revisions(spark, folder).select("rev_id", "title", "ts_ms", "links")
    snaps = snapshot.latest_revision_many(revs, cutoffs)
    g = graph.link_graph(snaps).select(F.col("cut").alias("run"), "title", "links")
    cuts = sorted(set(cutoffs))
    ranks = ranking.pagerank_runs(g, {i: iterations for i in range(len(cuts))})
    return ranks, cuts


def rank_history_yearly(spark, folder):
    """Each page's rank on 1 January of every year from 2002 to 2008."""
    years = list(range(2002, 2009))
    cutoffs = [int(datetime(y, 1, 1, tzinfo=timezone.utc).timestamp() * 1000) for y in years]
    ranks, cuts = _ranks_at(spark, folder, cutoffs)
    year_of = F.element_at(F.array(*[F.lit(y) for y in years]), F.col("run") + 1)
    return ranks.select(year_of.cast("int").alias("year"), "title", "rank")


def rank_change_between_cutoffs(spark, folder):
    """Ranks at 2006-01-01 and 2007-01-01 side by side."""
    a, b = 1136073600000, CUTOFF_MS
    ranks, cuts = _ranks_at(spark, folder, [a, b])
    side = ranks.groupBy("title").agg(
        F.max(F.when(F.col("run") == 0, F.col("rank"))).alias("rank_a"),
        F.max(F.when(F.col("run") == 1, F.col("rank"))).alias("rank_b"))
    return side.select("title", "rank_a", "rank_b",
                       (F.col("rank_b") - F.col("rank_a")).alias("delta"))


# -- raw dump ----------------------------------------------------------------

def _dump(spark, folder) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def filter_tagged_lines(spark, folder):
    """Dump lines tagged ``REVISION`` or ``MAIN``."""
    return dump_src.tagged_lines(_dump(spark, folder)).select("line_id", "tag", "line")


def count_dump_lines(spark, folder):
    """Lines per dump file, plus a NULL-file row with the total."""
    return _dump(spark, folder).rollup("source_file").agg(F.count("*").alias("n_lines"))


def tokenize_whitespace(spark, folder):
    """Each dump line's non-empty ASCII white-space tokens."""
    return _dump(spark, folder).select("line_id", whitespace_tokens(F.col("line")).alias("tokens"))


def scan_revision_records(spark, folder):
    """Dump records: header line and first ``MAIN`` line."""
    return dump_src.revision_records(_dump(spark, folder))


def parse_revision_dump(spark, folder):
    """Typed revisions from the dump."""
    return dump_src.parse_revision_dump(_dump(spark, folder))


def dump_quarantine(spark, folder):
    """Dump records the rank job cannot use, with a reason; their text is written aside."""
    return quarantine_dump(spark, _dump(spark, folder), scratch_path(spark, "quarantine"))


def link_snapshot_job(spark, folder):
    """Initial rank state from the dump, written as state text."""
    return jobs.snapshot_job(spark, _dump(spark, folder), scratch_path(spark, "snapshot"),
                        "2007-01-01T00:00:00Z")


def pagerank_from_dump(spark, folder):
    """The main program on the dump: ten iterations at the cutoff, ranks written as text."""
    return jobs.rank_dump(spark, _dump(spark, folder), scratch_path(spark, "ranks"),
                     ITERATIONS, "2007-01-01T00:00:00Z")


def pagerank_from_dump_literal(spark, folder):
    """The main program on the dump with the original job's literal semantics."""
    return jobs.rank_dump(spark, _dump(spark, folder), scratch_path(spark, "ranks-literal"),
                     ITERATIONS, "2007-01-01T00:00:00Z", mode="literal")


def category_ranks_as_of(spark, folder):
    """Pages and page rank of each category that the dump's current records name."""
    return categories.category_ranks(dump_src.categorised_revisions(_dump(spark, folder)), CUTOFF_MS, ITERATIONS)


def pagerank_saved_steps(spark, folder):
    """The main program on the dump with its whole state after every step, written as text."""
    return rank_dump_by_steps(spark, _dump(spark, folder), scratch_path(spark, "saved-steps"), ITERATIONS,
                              "2007-01-01T00:00:00Z")


# -- saved rank state -------------------------------------------------------

def _state_lines(spark, folder) -> DataFrame:
    return read_table(spark, folder, "rank_state_lines")


def scan_rank_state(spark, folder):
    """Saved state lines as typed rows; unreadable lines are also written aside."""
    parsed = state_src.parse_state_lines(_state_lines(spark, folder)).select(
        "line_id", "title", "links", "rank", "valid", "line").checkpoint()
    parsed.where(~F.col("valid")).select("line_id", "line").write.parquet(
        scratch_path(spark, "state-quarantine"))
    return parsed.drop("line")


def parse_rank_values(spark, folder):
    """The numeric rank of every readable state line."""
    return state_src.rank_values(_state_lines(spark, folder))


def rank_iteration_job(spark, folder):
    """One rank step over the saved state, written as new state text."""
    state, _skipped = jobs.iterate_state_job(spark, _state_lines(spark, folder),
                                        scratch_path(spark, "state"))
    return state


def pagerank_resume(spark, folder):
    """Three more steps from the saved state, persisting state after each."""
    return jobs.resume_job(spark, _state_lines(spark, folder), 3, scratch_path(spark, "resume"))


def pagerank_resume_literal(spark, folder):
    """Three more steps from the saved state by the original job's rule, persisting state after each."""
    return jobs.resume_job(spark, _state_lines(spark, folder), 3, scratch_path(spark, "resume-literal"), mode="literal")


def sink_rank_state(spark, folder):
    """Initial state rendered (and written) as state text."""
    lines = state_src.state_lines(init_ranks(spark, folder)).checkpoint()
    lines.select("line").write.mode("errorifexists").text(scratch_path(spark, "state-text"))
    return lines


def sink_ranks(spark, folder):
    """Final ranks rendered (and written) as rank text."""
    lines = state_src.ranks_lines(pagerank_as_of(spark, folder)).checkpoint()
    lines.select("line").write.mode("errorifexists").text(scratch_path(spark, "ranks-text"))
    return lines


# -- requests and table upkeep ----------------------------------------------

def validate_run_requests(spark, folder):
    """Every run request's checked arguments and outcome."""
    return validate_requests(read_table(spark, folder, "run_requests"))


def run_requested_ranks(spark, folder):
    """Ranks for every accepted run request, each written to its output folder."""
    revs = revisions(spark, folder).select("rev_id", "title", "ts_ms", "links")
    ranks, _status = requested_ranks(spark, revs, read_table(spark, folder, "run_requests"),
                                     scratch_path(spark, "requests"))
    return ranks


def dedup_revision_feed(spark, folder):
    """The feed without redeliveries, written as a table."""
    path = scratch_path(spark, "feed")
    dedup_feed(read_table(spark, folder, "revisions")).write.parquet(path)
    return spark.read.parquet(path)


def snapshot_upsert(spark, folder):
    """Current revision per page after merging the feed's daily batches in order."""
    feed = revisions(spark, folder).withColumn(
        "batch", utc_day(F.unix_millis(F.col("ingested_at"))).cast("string"))
    # Each merge takes a year of daily batches; any grouping gives the same table.
    table = upsert_feed(spark, feed, scratch_path(spark, "snapshot-table"), "batch",
                        batches_per_merge=366)
    return table.select("title", "rev_id", "ts_ms", "links")


# -- words ----------------------------------------------------------------------

def _corpus(spark, folder) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def word_count_job(spark, folder):
    """Word counts of the corpus, written as ``(word,count)`` lines."""
    return jobs.word_count_job(spark, _corpus(spark, folder), scratch_path(spark, "word-counts"))


def tokenize_words(spark, folder):
    """Every space-separated token with its line and position."""
    return words.tokenize(_corpus(spark, folder))


def word_count_per_file(spark, folder):
    """Word counts within each source file."""
    return words.word_count_by(_corpus(spark, folder), "source_file")


def word_index(spark, folder):
    """The lines of each file on which every word occurs, stored as a table sorted by word."""
    path = scratch_path(spark, "word-index")
    words.write_word_index(_corpus(spark, folder), path)
    return spark.read.parquet(path)


def top_words(spark, folder):
    """The hundred most frequent words."""
    return words.top_words(words.word_count(_corpus(spark, folder)), 100)


def distinct_word_count(spark, folder):
    """Lines, tokens and distinct words of the corpus."""
    return words.corpus_summary(_corpus(spark, folder))


def sink_word_counts(spark, folder):
    """Word counts rendered (and written) as ``(word,count)`` lines."""
    lines = word_count_lines(words.word_count(_corpus(spark, folder))).checkpoint()
    lines.write.mode("errorifexists").text(scratch_path(spark, "count-text"))
    return lines


def approx_distinct_words(spark, folder):
    """Estimated number of distinct words."""
    return words.approx_distinct_words(_corpus(spark, folder))


def approx_top_words(spark, folder):
    """Frequent words estimated in one pass."""
    return words.approx_top_words(_corpus(spark, folder))


# -- single operators over the tables -----------------------------------------
#
# Each building block of the jobs above, run on its own over whole tables.

def project_revision_header(spark, folder):
    """Revision id, title and edit-time text taken by position from each dump header."""
    recs = dump_src.header_fields(dump_src.revision_records(_dump(spark, folder)))
    return recs.select("source_file", "line_no", "rev_id", "title", "ts_text")


def extract_outlinks(spark, folder):
    """The out-links of each dump record's first ``MAIN`` line, in order."""
    recs = dump_src.revision_records(_dump(spark, folder)).where(F.col("main").isNotNull())
    return recs.select("source_file", "line_no", dump_src.main_links(F.col("main")).alias("links"))


def filter_valid_timestamp(spark, folder):
    """Feed rows whose edit time parses to a positive instant."""
    revs = revisions(spark, folder)
    return revs.where(F.col("ts_ms") > 0).select("rev_id", "title", "ts_ms", "links")


def filter_before_cutoff(spark, folder):
    """Valid-time feed rows strictly before the cutoff."""
    valid = filter_valid_timestamp(spark, folder)
    return valid.where(F.col("ts_ms") < F.lit(CUTOFF_MS))


def drop_self_links(spark, folder):
    """Every revision's links without the page's own title (repeats kept)."""
    revs = read_table(spark, folder, "revisions").where(F.col("links").isNotNull())
    return revs.select("rev_id", "title", F.array_remove("links", F.col("title")).alias("links"))


def dedup_links(spark, folder):
    """Every revision's links without self-links, first occurrence of each kept."""
    revs = read_table(spark, folder, "revisions").where(F.col("links").isNotNull())
    return revs.select("rev_id", "title", exact_links("links", "title").alias("links"))


def dedup_links_substring(spark, folder):
    """Every revision's links under the substring rule."""
    revs = revisions(spark, folder).where(F.col("links").isNotNull())
    return revs.select("rev_id", "title", "ts_ms",
                       substring_links("links", "title", "ts_ms").alias("links"))


def latest_revision(spark, folder):
    """Each page's latest revision over the whole history."""
    revs = revisions(spark, folder).select("rev_id", "title", "ts_ms", "links")
    return snapshot.latest_revision(revs).select("title", "rev_id", "ts_ms", "links")


def sum_contributions(spark, folder):
    """Total share each page receives in one step from rank 1 at the cutoff."""
    return ranking.contributions(_graph(spark, folder)).select("title", "inflow")


def apply_damping(spark, folder):
    """Received shares turned into the new rank, for every vertex at the cutoff."""
    return reattach_adjacency(spark, folder).select("title", "inflow", "rank")


def out_degree(spark, folder):
    """Cleaned out-degree of each current page at the cutoff."""
    return out_degree_as_of(spark, folder).select("title", "out_degree")


def word_count(spark, folder):
    """Occurrences of every space-separated token of the corpus."""
    return words.word_count(_corpus(spark, folder))


def count_lines(spark, folder):
    """Number of corpus lines and dump lines."""
    corpus = _corpus(spark, folder).select(F.lit("corpus_lines").alias("source"))
    dump_rows = _dump(spark, folder).select(F.lit("dump_lines").alias("source"))
    return corpus.unionByName(dump_rows).groupBy("source").agg(F.count("*").alias("n_lines"))


def pagerank(spark, folder):
    """Ten rank steps from the snapshot at the cutoff."""
    return pagerank_as_of(spark, folder)
