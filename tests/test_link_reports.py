"""Related pages, click distances, scores, credit and saved runs on small graphs made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from linkrank.operators import credit, graph, related, traversal, words
from linkrank.plans import catalog, saved_steps
from linkrank.session import complete_folders, scratch_path

GRAPH = "title string, links array<string>"


@pytest.fixture(scope="module")
def lists():
    rng = random.Random(8)
    return {f"p{i:02d}": rng.sample([f"t{k}" for k in range(40)], rng.randint(0, 25)) for i in range(30)} | {"p99": []}


@pytest.mark.parametrize("block", [3, 100])
def test_common_links_of_short_and_long_lists(spark, lists, block):
    want = Counter(pair for links in lists.values() for pair in permutations(sorted(links), 2) if pair[0] < pair[1])
    got = related.common_links(spark.createDataFrame(list(lists.items()), GRAPH), block).collect()
    assert {(r.page_a, r.page_b): r.n_common for r in got} == want


def test_a_page_with_thousands_of_links(spark):
    """Every link counts: each target's ten smallest companions, with the one pair that a second page repeats first."""
    targets = [f"t{i:04d}" for i in range(1500)]
    g = spark.createDataFrame([("long", targets), ("short", [targets[-2], targets[-1]])], GRAPH)
    got = {}
    for r in related.related_pages(g).collect():
        got.setdefault(r.title, []).append((r.place, r.related, r.n_common))
    assert len(got) == 1500
    assert sorted(got["t0005"]) == [(i + 1, t, 1) for i, t in enumerate([*targets[:5], *targets[6:11]])]
    assert sorted(got["t1499"])[:2] == [(1, "t1498", 2), (2, "t0000", 1)] and len(got["t1499"]) == 10


@pytest.mark.parametrize("held, at_once", [(20, 7), (10_000, 100), (10_000, 10_000)])
def test_related_pages_counted_in_parts(spark, lists, held, at_once):
    """Small limits spread one target's partners over tasks, and its lists over several rounds of counting."""
    n = Counter(pair for links in lists.values() for pair in permutations(links, 2))
    want = {(a, i + 1, b, n[a, b]) for a in {a for a, _ in n}
            for i, b in enumerate(sorted((b for x, b in n if x == a), key=lambda b: (-n[a, b], b))[:10])}
    got = related.related_pages(spark.createDataFrame(list(lists.items()), GRAPH), held=held, at_once=at_once).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_clicks_along_a_long_chain(spark):
    chain = [(f"c{i}", [f"c{i + 1}", "c0", f"c{i // 2}"]) for i in range(45)] + [("island", ["c3"]), ("c7x", [])]
    got = {r.title: r.clicks for r in traversal.click_distances(spark.createDataFrame(chain, GRAPH), "c0").collect()}
    assert got == {f"c{i}": i for i in range(46)} | {"island": None, "c7x": None}


def test_clicks_without_the_start_page(spark):
    g = spark.createDataFrame([("a", ["b"])], GRAPH)
    assert {tuple(r) for r in traversal.click_distances(g, "A").collect()} == {("a", None), ("b", None)}
    assert traversal.click_distances(g.where("false"), "a").count() == 0


def test_hubs_and_authorities_equal_matrix_products(spark, lists):
    got = {r.title: (r.hub, r.authority) for r in
           traversal.hubs_and_authorities(spark.createDataFrame(list(lists.items()), GRAPH)).collect()}
    names = sorted(lists.keys() | {t for links in lists.values() for t in links})
    m = np.zeros((len(names), len(names)))
    for page, links in lists.items():
        m[names.index(page), [names.index(t) for t in links]] = 1
    hub = np.ones(len(names))
    for _ in range(20):
        authority = m.T @ hub
        authority /= np.linalg.norm(authority)
        hub = m @ authority
        hub /= np.linalg.norm(hub)
    assert got.keys() == set(names)
    assert np.allclose([got[n] for n in names], np.stack([hub, authority], 1), atol=1e-12)


def test_scores_without_links_are_zero(spark):
    none = traversal.hubs_and_authorities(spark.createDataFrame([("a", []), ("b", [])], GRAPH)).collect()
    assert sorted(map(tuple, none)) == [("a", 0.0, 0.0), ("b", 0.0, 0.0)]


def test_credit_goes_to_the_start_of_the_unbroken_run(spark):
    """``x`` was added by ann, removed, and added again by bob; nobody knows who added ``y``."""
    revs = spark.createDataFrame(
        [(1, "p", 10, ["x"], "ann"), (2, "p", 20, [], "eve"), (3, "p", 30, ["x", "p"], "bob"), (3, "p", 30, ["x", "p"], "bob"),
         (4, "p", 40, ["x", "y"], None), (5, "p", 99, ["z"], "late")],
        "rev_id bigint, title string, ts_ms bigint, links array<string>, editor string")
    g = graph.graph_as_of(revs, 50).select("title", "links")
    ranks = spark.createDataFrame([("p", 3.0), ("x", 1.0), ("y", 1.0)], "title string, rank double")
    got = {tuple(r) for r in credit.link_credit(revs, g, ranks, 50).collect()}
    assert got == {("bob", 1, 1.5), (None, 1, 1.5)}


def test_credited_links_add_up_to_the_graph(spark, odd):
    credited = catalog.link_credit_by_editor(spark, odd).groupBy().sum("n_links").first()[0]
    assert credited == catalog.link_graph_as_of(spark, odd).count()


def test_word_index_finds_lines(spark, monkeypatch):
    monkeypatch.setattr(words, "INDEX_BLOCK_LINES", 4)
    lines = spark.createDataFrame([("f", i, "the  the" if i % 2 else f"w{i} the") for i in range(1, 30)] + [("g", 1, "")],
                                  "source_file string, line_no bigint, line string")
    path = scratch_path(spark, "index")
    words.write_word_index(lines.unionByName(lines), path)
    index = spark.read.parquet(path)
    assert index.where("word = 'the'").first().line_nos == list(range(1, 30))
    assert sorted(map(tuple, words.lines_with(index, "").collect())) == [("f", i) for i in range(1, 30, 2)] + [("g", 1)]


def test_a_stopped_run_continues_from_its_last_complete_step(spark, odd):
    dump = spark.read.parquet(os.path.join(odd, "dump_lines.parquet"))
    cutoff, rows = "2007-01-01T00:00:00Z", lambda df: sorted(map(tuple, df.collect()))
    whole = rows(saved_steps.rank_dump_by_steps(spark, dump, scratch_path(spark, "whole"), 4, cutoff))
    work = scratch_path(spark, "stopped")
    saved_steps.rank_dump_by_steps(spark, dump, work, 2, cutoff)
    run = os.path.dirname(complete_folders(spark, f"{work}/*/step-0002-*")[0])
    spark.createDataFrame([("Half\tWritten  9.0",)], "line string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(f"{run}/step-0003-{'0' * 32}")
    before = saved_steps.complete_steps(spark, run)
    assert set(before) == {0, 1, 2}
    again = saved_steps.rank_dump_by_steps(spark, dump.where("1 / 0 > 0"), work, 4, cutoff)  # the dump is not read again
    assert rows(again) == whole
    assert before.items() <= saved_steps.complete_steps(spark, run).items()
    assert len(complete_folders(spark, f"{run}/ranks-0004-*")) == 1
