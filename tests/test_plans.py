"""Physical plans: no Python UDFs, no Cartesian products, edges never re-shuffled."""

from __future__ import annotations

import os

import pytest

from linkrank.operators import snapshot
from linkrank.plans import catalog

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")

PURE = ["latest_revision_as_of", "link_graph_as_of", "link_graph_as_of_substring",
        "in_degree_as_of", "red_links_as_of", "mutual_links_as_of", "graph_stats_as_of",
        "link_intervals", "link_churn", "revisions_per_page", "monthly_edit_counts",
        "clean_revision_links", "parse_revision_dump", "scan_revision_records",
        "filter_tagged_lines", "word_count_per_file", "distinct_word_count", "top_words",
        "approx_top_words", "approx_distinct_words", "parse_rank_values",
        "validate_run_requests"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_slow_operators(spark, data_root, name):
    text = plan_text(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in text


@pytest.mark.parametrize("name, most", [("in_degree_as_of", 1), ("red_links_as_of", 1), ("pagerank_step", 1),
                                        ("graph_stats_as_of", 3)])
def test_feed_is_scanned_once_for_each_aggregate(spark, data_root, name, most):
    text = plan_text(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    assert 1 <= text.count("FileScan parquet") <= most, text


def test_link_intervals_shuffle_each_history_once(spark, data_root):
    text = plan_text(catalog.link_intervals(spark, os.path.join(data_root, "sf0.001")))
    # Two readers (short and long runs), each with busy pages, their counts and slice edges, and the long runs' pairs.
    assert text.count("Exchange hashpartitioning(") <= 11, text


def test_snapshots_at_many_cutoffs_shuffle_the_feed_once(spark, data_root):
    revs = catalog.revisions(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(snapshot.latest_revision_many(revs, [1136073600000, 1167609600000]))
    assert text.count("Exchange") == 1, text


def _outer_lines(text: str) -> list[str]:
    """Plan lines outside cached sub-plans."""
    out, cached_at = [], None
    for line in text.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if cached_at is not None and depth > cached_at:
            continue
        cached_at = None
        out.append(line)
        if "InMemoryTableScan" in line:
            cached_at = depth
    return out


def test_text_lines_are_not_shuffled(spark, scratch):
    from linkrank.sources.text import read_text_lines

    for i in range(3):
        with open(f"{scratch}/f{i}.txt", "w") as f:
            f.write("".join(f"line {j}\n" for j in range(50)))
    lines = _outer_lines(plan_text(read_text_lines(spark, scratch)))
    assert not [ln for ln in lines if "Exchange" in ln and "Broadcast" not in ln], "\n".join(lines)
    assert any("BroadcastHashJoin" in ln for ln in lines)
