"""Runs found through the grammar equal those of a scan over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linkrank.llm import periodic_runs


def _scan(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((start, length, q) for (start, length), q in found.items())


def _collapse(words: list) -> str:
    dropped = {i for start, length, q in _scan(words) for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def loops():
    """Made-up texts in which stretches repeat, also within other repetitions."""
    rng, texts = random.Random(2), []
    for _ in range(400):
        words, size, kinds = [], rng.randint(0, 150), rng.choice([1, 2, 3, 40])
        while len(words) < size:
            if words and rng.random() < 0.4:
                period = rng.randint(1, min(len(words), 20))
                words += (words[-period:] * rng.randint(1, 9))[:rng.randint(1, 90)]
            words += [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(0, 9))]
        texts.append(words)
    return texts


def test_runs_equal_a_scan(spark, loops):
    spaces = ["  ", "\n", " \t\r\n\x0b\x0c"]
    rows = [(i, spaces[i % 3].join(words), "x", 1) for i, words in enumerate(loops)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, start int")
    found = {r.doc_id: r for r in periodic_runs.runs(docs).collect()}
    assert sum(len(r.runs) > 0 for r in found.values()) > 100
    for i, words in enumerate(loops):
        assert [tuple(run) for run in found[i].runs] == _scan(words), words
        assert found[i].collapsed == _collapse(words)


def test_one_text_in_parts_or_alone(loops, monkeypatch):
    words = [w for text in loops[:60] for w in text]
    ids = np.unique(words, return_inverse=True)[1]
    whole = periodic_runs.find_runs(ids, np.zeros(len(ids), np.int64))
    assert [(a, b - a, q) for a, b, q in whole.tolist()] == _scan(words)
    monkeypatch.setattr(periodic_runs, "PART_PAIRS", 50)
    assert (periodic_runs.find_runs(ids, np.zeros(len(ids), np.int64)) == whole).all()


def test_odd_rows(spark, odd_docs, no_docs):
    found = periodic_runs.digests(periodic_runs.runs(odd_docs)).collect()
    assert len(found) == 11 and all(r.n_runs == 0 and r.start is None and r.exponent_milli is None for r in found)
    assert len({r.collapsed_sha256 for r in found if r.doc_id in (1, 2, 3)}) == 1
    assert periodic_runs.runs(no_docs).count() == 0


def test_longest_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "x " + "c d " * 5 + "x c")], "doc_id bigint, text string")
    row, = periodic_runs.digests(periodic_runs.runs(docs)).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 10, 2, 5000)
