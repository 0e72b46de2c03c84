"""PageRank on a small hand-checked graph, in both modes, and its laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph, snapshot
from linkrank.operators.feed import with_ts_ms
from linkrank.plans import jobs

CUTOFF = 1167609600000  # 2007-01-01T00:00:00Z

# A small invented revision history: A is edited twice, B once before and
# once exactly at the cutoff, D has a bare link line, E has a bad time.
GOLDEN = [
    (1, "A", "2005-01-01T00:00:00Z", ["D"]),
    (2, "A", "2006-01-01T00:00:00Z", ["B", "C", "A", "B"]),
    (3, "B", "2006-02-01T00:00:00Z", ["C"]),
    (4, "C", "2006-03-01T00:00:00Z", ["A", "X"]),
    (5, "D", "2006-04-01T00:00:00Z", []),
    (6, "B", "2007-01-01T00:00:00Z", ["A"]),
    (7, "E", "not-a-date", ["A"]),
]

DEFAULT = {
    1: {"A": 0.575, "B": 0.575, "C": 1.425, "D": 0.15, "X": 0.575},
    2: {"A": 0.755625, "B": 0.394375, "C": 0.883125, "D": 0.15, "X": 0.755625},
}
LITERAL = {
    1: {"A": 0.433333, "B": 0.433333, "C": 0.858333, "D": 0.15, "X": 0.433333, "": 1.991667},
    2: {"A": 0.393194, "B": 0.272778, "C": 0.456944, "D": 0.15, "X": 0.393194, "": 2.888889},
}


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame(GOLDEN, "rev_id bigint, title string, ts_text string, links array<string>")
    return with_ts_ms(df)


def _ranks(df):
    return {r.title: r.rank for r in df.collect()}


def test_snapshot(golden):
    snap = {r.title: r.links for r in graph.graph_as_of(golden, CUTOFF).collect()}
    assert snap == {"A": ["B", "C"], "B": ["C"], "C": ["A", "X"], "D": []}


def test_ties_prefer_higher_rev_id(spark):
    rows = [(1, "A", "2006-01-01T00:00:00Z", ["B"]), (2, "A", "2006-01-01T00:00:00Z", ["C"]),
            (None, "A", "2006-01-01T00:00:00Z", ["D"])]
    df = with_ts_ms(spark.createDataFrame(rows, "rev_id bigint, title string, ts_text string, links array<string>"))
    assert snapshot.latest_revision(df, CUTOFF).first().links == ["C"]


def test_no_link_line_never_wins(spark):
    rows = [(1, "A", "2005-01-01T00:00:00Z", ["B"]), (2, "A", "2006-01-01T00:00:00Z", None),
            (3, "B", "2005-01-01T00:00:00Z", ["A"]), (4, "B", "2006-01-01T00:00:00Z", [])]
    df = with_ts_ms(spark.createDataFrame(rows, "rev_id bigint, title string, ts_text string, links array<string>"))
    got = {r.title: r.rev_id for r in snapshot.latest_revision(df, CUTOFF).collect()}
    assert got == {"A": 1, "B": 4}


@pytest.mark.parametrize("mode", ["default", "literal"])
def test_stopped_run_resumes_to_the_same_ranks(spark, scratch, mode):
    """A run's saved state after three steps and two more steps equal five steps."""
    rows = [("f", 2 * i, line) for i, line in enumerate(
        x for n, title, when, links in GOLDEN
        for x in (f"REVISION 1 {n} {title} {when} u 1", f"MAIN {' '.join(links)}"))]
    dump = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    full = _ranks(jobs.rank_dump(spark, dump, None, 5, "2007-01-01T00:00:00Z", mode))
    jobs.rank_dump(spark, dump, None, 3, "2007-01-01T00:00:00Z", mode, state_path=f"{scratch}/state")
    saved = f"{scratch}/state/iter-0003"
    assert _ranks(jobs.resume_job(spark, saved, 2, f"{scratch}/more", mode)) == pytest.approx(full, rel=1e-12)
    first = jobs.snapshot_job(spark, dump, None, "2007-01-01T00:00:00Z", mode=mode)
    for _ in range(5):
        first = jobs.state_step(first, mode == "literal").checkpoint()
    assert _ranks(first) == pytest.approx(full, rel=1e-12)


def test_skipped_state_lines_are_reported(spark, scratch):
    # Made-up state text: one good line, one without a tab, one with a bad rank.
    lines = spark.createDataFrame([(1, "A\tB  1.0"), (2, "A B 1.0"), (3, "C\t abc")], "line_id bigint, line string")
    state, skipped = jobs.iterate_state_job(spark, lines, f"{scratch}/new")
    assert skipped == 2 and spark.read.json(f"{scratch}/new-skipped").first().skipped_lines == 2
    assert _ranks(state) == pytest.approx({"A": 0.15, "B": 1.0})


def test_every_rank_at_least_teleport(spark, sf001):
    from linkrank.plans import catalog

    low = catalog.pagerank_as_of(spark, sf001).agg(F.min("rank")).first()[0]
    assert low >= 0.15 - 1e-12
