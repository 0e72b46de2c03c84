"""Exact and near copies and repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import random
import uuid
from collections import Counter

import numpy as np
import pytest

from linkrank.llm import exact, near_copies, repeats
from linkrank.llm.components import components
from linkrank.llm.suffix_array import common_prefixes, suffix_array


def _index() -> str:
    return f"digests_{uuid.uuid4().hex}"


def test_exact_copies(spark, odd_docs, no_docs):
    index = _index()
    got = exact.add_batch(spark, odd_docs, index).collect()
    assert len(got) == 11
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got if r.doc_id in (1, 2, 4, 5, None)} == {
        (1, 2, 2), (2, 2, 2), (4, 5, 3), (5, 5, 3), (None, 5, 3)}
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
    again = exact.add_batch(spark, odd_docs, index).collect()
    assert not any(r.kept for r in again) and {r.keep_id for r in again} == {r.keep_id for r in got}
    assert exact.add_batch(spark, no_docs, index).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)], "a bigint, b bigint")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def _shingles(text: str) -> set:
    w = text.split()
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def test_near_copies_match_all_pairs(spark, sentence, monkeypatch):
    rng, rows = random.Random(2), []
    for group in range(12):  # edited copies, some on either side of the threshold
        words = sentence(80).split()
        for _ in range(14):
            changed = list(words)
            for at in rng.sample(range(80), rng.randint(0, 4)):
                changed[at] = "new"
            rows.append((len(rows), " ".join(changed)))
    monkeypatch.setattr(near_copies, "FEW", 2)  # so that later rounds take part
    monkeypatch.setattr(near_copies, "STRAYS", 2)
    got = {r.doc_id: r for r in near_copies.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    sets, top = {i: _shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in range(14):
        for i, a in sets.items():
            for j, b in sets.items():
                if 100 * len(a & b) >= 75 * len(a | b):
                    top[i] = top[j] = min(top[i], top[j])
    assert {i: r.component_id for i, r in got.items()} == top
    assert all(r.n_shingles == len(sets[i]) for i, r in got.items())


@pytest.mark.parametrize("copies", [200, 2_000])  # compared within the keys, and after wider bands
def test_copies_similar_only_to_their_original(spark, copies):
    rng, original, rows = random.Random(5), [f"w{k}" for k in range(200)], []
    for i in range(copies + 1):  # made-up texts; the original has neither the smallest nor the largest id
        words = list(original)
        for at in rng.sample(range(200), 5) if i != copies // 2 else ():
            words[at] = f"new{i}"
        rows.append((i, " ".join(words)))
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == copies + 1 and {r.component_id for r in got} == {0}


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    got = [tuple(r) for r in near_copies.near_copies(odd_docs).collect()]
    assert len(got) == 11
    assert {(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (5, 116, 4, False), (6, 117, 4, False)} <= set(got)
    assert near_copies.near_copies(no_docs).count() == 0


def test_suffix_array_matches_sorting():
    rng = random.Random(3)
    for _ in range(400):
        text = bytes(rng.randint(97, 96 + rng.choice([1, 2, 3, 26])) for _ in range(rng.randint(0, 60))) * rng.choice([1, 3])
        s = np.frombuffer(text, np.uint8)
        order = suffix_array(s)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        if text:
            lengths = common_prefixes(s, order)
            for i, j in zip(order, order[1:]):
                n = lengths[j]
                assert text[i:i + n] == text[j:j + n] and text[i + n:i + n + 1] != text[j + n:j + n + 1]


def _cut(rows):
    """What is left of every text, by looking at every 400-byte window."""
    raw = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k:k + 400] for _, b in raw for k in range(len(b) - 399))
    for i, b in raw:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        yield i, len(b), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()


def test_repeated_passages_match_all_windows(spark, sentence, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", 20)  # so that a common passage is dealt out
    passage = sentence(110)
    rows = [(i, sentence(i % 50) + "xyz"[i % 3] + passage + "xyz"[i % 2] + sentence(i % 40)) for i in range(70)]
    rows += [(100, "a" * 1_200), (101, None), (102, sentence(60) * 4), (103, passage[:399])]
    got = repeats.digests(repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert sorted(map(tuple, got.collect())) == sorted(_cut(rows))
    odd = repeats.digests(repeats.remove_repeats(odd_docs))
    want = _cut([(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()])
    assert sorted(map(str, map(tuple, odd.collect()))) == sorted(map(str, want))
    assert repeats.remove_repeats(no_docs).count() == 0


def test_a_batch_can_be_run_again(spark):
    """A job that stopped after it had added its texts keeps the same rows when it is run again."""
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id bigint, text string")
    index = _index()
    first, again, later = (sorted(map(tuple, exact.add_batch(spark, docs, index, batch=b).collect())) for b in ("x", "x", "y"))
    assert first == again and [r[3] for r in first] == [False, True, True]
    assert not any(r[3] for r in later)


def test_shorter_passages_and_whole_characters(spark, sentence):
    """é shares its last byte with ũ and its first with è, so the passages begin and end inside characters; a real � stays."""
    passage = sentence(60)[:150]
    texts = [f"one � é{passage}é two", f"three ũ{passage}è four �", "neither �"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.repeats[0] if r.repeats else None for r in repeats.remove_repeats(docs).collect()} == {None}
    cut = {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(docs, length=120, split_characters=False).collect()}
    assert cut == {0: "one �  two", 1: "three  four �", 2: "neither �"}
