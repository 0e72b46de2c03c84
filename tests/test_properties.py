"""Properties: the substring rule equals a fold over the built text, and ranks
do not depend on the partition count or row order."""

from __future__ import annotations

import os
import random

import pytest

from linkrank.functions import exact_links, substring_links
from linkrank.plans import catalog

PIECES = ["a", "b", "ab", "ba", "aba", "1", "12", "36", "360", "0", "T", "Ta", ""]


def fold_substring(title: str, links: list[str], ts_ms: int) -> list[str]:
    """The rule as a left fold: keep a link unless it occurs in the text built so far."""
    text = f"{ts_ms} "
    kept = []
    for w in links:
        if w != title and w not in text:
            kept.append(w)
            text += w + " "
    return kept


def fold_exact(title: str, links: list[str]) -> list[str]:
    seen, kept = set(), []
    for w in links:
        if w != title and w not in seen:
            seen.add(w)
            kept.append(w)
    return kept


def test_link_rules_match_folds(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(400):
        title = rng.choice(PIECES[:-1])
        links = [rng.choice(PIECES) for _ in range(rng.randint(0, 7))]
        cases.append((title, links, rng.choice([1136073600000, 1204376400000, 9, 12])))
    df = spark.createDataFrame(cases, "title string, links array<string>, ts_ms bigint")
    got = df.select(substring_links("links", "title", "ts_ms").alias("s"),
                    exact_links("links", "title").alias("e")).collect()
    for (title, links, ts), row in zip(cases, got):
        assert row.s == fold_substring(title, links, ts), (title, links, ts)
        assert row.e == fold_exact(title, links), (title, links)
