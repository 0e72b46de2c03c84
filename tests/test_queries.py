"""Queries without DuckDB SQL, checked against exact answers and their laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph, sequence, words
from linkrank.plans import catalog
from linkrank.sources.word_counts import count_lines


def test_approx_words_within_bounds(spark, sf001):
    exact = catalog.distinct_word_count(spark, sf001).first()
    est = catalog.approx_distinct_words(spark, sf001).first().n_distinct_est
    assert abs(est - exact.n_distinct) <= 0.05 * exact.n_distinct
    counts = {r.word: r.n for r in catalog.word_count_job(spark, sf001).collect()}
    total = sum(counts.values())
    top = {r.word: r.n_est for r in catalog.approx_top_words(spark, sf001).collect()}
    assert len(top) <= 100
    for w, n in counts.items():
        if n >= 0.01 * total:
            assert w in top
    for w, n_est in top.items():
        assert abs(n_est - counts[w]) <= 0.001 * total
        assert counts[w] >= 0.005 * total


def test_approx_link_targets(spark, sf001):
    revs = catalog.revisions(spark, sf001).where(F.col("links").isNotNull())
    exact = revs.select(F.explode("links")).distinct().count()
    est = catalog.approx_distinct_link_targets(spark, sf001).first().n_targets_est
    assert abs(est - exact) <= 0.05 * exact


def test_rank_quantiles(spark, sf001):
    ranks = sorted(r.rank for r in catalog.pagerank_as_of(spark, sf001).collect())
    m = len(ranks)
    for r in catalog.approx_rank_quantiles(spark, sf001).collect():
        below = sum(1 for x in ranks if x < r.value)
        upto = sum(1 for x in ranks if x <= r.value)
        assert below - 0.001 * m - 1 <= r.q * m <= upto + 0.001 * m + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_intervals_give_each_cutoff(spark, data_root, folder):
    revs = catalog.revisions(spark, f"{data_root}/{folder}").select("rev_id", "title", "ts_ms", "links", "ingested_at")
    intervals = graph.link_intervals(revs).persist()
    for cutoff in [1041379200000, 1136073600000, 1167609600000, 1199145600000]:
        want = sorted((r.src, r.dst) for r in graph.edge_list(
            graph.graph_as_of(revs, cutoff)).collect())
        got = sorted((r.src, r.dst) for r in intervals.where(
            (F.col("from_ms") < cutoff)
            & (F.col("to_ms").isNull() | (F.col("to_ms") >= cutoff))).collect())
        assert got == want


@pytest.mark.parametrize("busy_rows", [3, 10_000])
def test_link_intervals_of_busy_pages(spark, monkeypatch, busy_rows):
    monkeypatch.setattr(sequence, "BUSY_ROWS", busy_rows)
    week, rng = graph.HISTORY_BUCKET_MS, random.Random(5)
    rows = [(i, title, rng.choice([1, 2, 3, 9]) * week + rng.randrange(4), rng.sample("abcdP", rng.randrange(5)))
            for title, n in (("P", 25), ("Q", 3)) for i in range(n)]
    want = []
    for title in "PQ":
        last = {ts: links for _, t, ts, links in sorted(rows, key=lambda r: (r[2], r[0])) if t == title}
        times = [*sorted(last), None]
        for dst in set("abcdP") - {title}:
            start = None
            for ts in times:
                linked = ts is not None and dst in last[ts]
                if linked and start is None:
                    start = ts
                elif start is not None and not linked:
                    want.append((title, dst, start, ts))
                    start = None
    revs = spark.createDataFrame(rows, "rev_id bigint, title string, ts_ms bigint, links array<string>")
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in graph.link_intervals(revs).collect())


def test_stats_match_parts(spark, sf001):
    s = catalog.graph_stats_as_of(spark, sf001).first()
    assert s.n_pages == catalog.latest_revision_as_of(spark, sf001).count()
    assert s.n_edges == catalog.link_graph_as_of(spark, sf001).count()
    assert s.n_vertices == catalog.pagerank_step(spark, sf001).count()
    assert s.n_empty == catalog.dangling_pages_as_of(spark, sf001).count()


def test_rank_history_and_change(spark, sf001):
    hist = catalog.rank_history_yearly(spark, sf001).where(F.col("year") == 2007)
    a = {r.title: r.rank for r in hist.collect()}
    b = {r.title: r.rank for r in catalog.pagerank_as_of(spark, sf001).collect()}
    assert a.keys() == b.keys()
    assert all(a[t] == pytest.approx(b[t], rel=1e-12) for t in a)
    ch = catalog.rank_change_between_cutoffs(spark, sf001).where(F.col("rank_b").isNotNull())
    assert {r.title: r.rank_b for r in ch.collect()} == pytest.approx(b, rel=1e-12)


def test_word_count_lines(spark):
    lines = spark.createDataFrame([("a,b (c) a,b",), ("",)], "line string")
    got = sorted(r.line for r in count_lines(words.word_count(lines)).collect())
    assert got == ["((c),1)", "(,1)", "(a,b,2)"]
