"""Tokens, packing, nearest vectors and the two classifiers."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from linkrank.llm import (byte_bpe, language, neighbours, packing, quality, queries, token_counts, token_files, unigram)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(byte_bpe.vocabulary_path(None, queries.BYTE_BPE))


def _library_ids(vocabulary, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids


def test_token_counts(spark, odd_docs, no_docs, vocabulary, scratch):
    want = sorted((r.text or "", len(_library_ids(vocabulary, r.text))) for r in odd_docs.collect())
    for _ in range(2):  # the second time from the cache
        got = token_counts.token_counts(spark, odd_docs, vocabulary, f"{scratch}/cache", limit=5)
        assert sorted(r.n_tokens for r in got.collect()) == sorted(n for _, n in want)
        assert all(r.over_limit == (r.n_tokens > 5) for r in got.collect())
    assert spark.read.parquet(f"{scratch}/cache").select("digest").distinct().count() == len({t for t, _ in want})
    assert token_counts.token_counts(spark, no_docs, vocabulary, f"{scratch}/cache").count() == 0


def test_token_files(spark, odd_docs, no_docs, vocabulary, scratch):
    token_files.write_tokens(spark, odd_docs, vocabulary, f"{scratch}/ids")
    rows = token_files.read_tokens(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9]
    texts, start = {r.doc_id: r.text for r in odd_docs.collect()}, 0
    for r in rows:
        assert (r.start, r.ids) == (start, _library_ids(vocabulary, texts[r.doc_id]) + [2])
        start += r.n_tokens
    sums = token_files.checksums(token_files.read_tokens(spark, f"{scratch}/ids")).collect()
    assert {r.start: r.ids_crc32 for r in sums} == {r.start: zlib.crc32(np.array(r.ids, "<u4")) for r in rows}
    token_files.write_tokens(spark, no_docs, vocabulary, f"{scratch}/none")
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_pieces_keep_their_ids_when_old_ones_are_forgotten(vocabulary, sentence, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 20)
    encoder = byte_bpe.Encoder(vocabulary)
    for text in [sentence(15) + f" it's no. {i}\n\n  é" for i in range(20)] + ["", " ", "café 12", "n° 1"]:
        ids = encoder.library.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text).tolist() == ids
        assert encoder.count(text) == len(ids)
    assert encoder.known.older


def test_unigram_finds_the_best_segmentation():
    pieces = [("<unk>", 0.0, "unknown"), *[(f"<0x{b:02X}>", 0.0, "byte") for b in range(256)],
              *[(p, s, "normal") for p, s in [("▁", -2.0), ("a", -1.5), ("b", -1.6), ("ab", -2.5), ("▁a", -2.2), ("bab", -3.1),
                                               ("aba", -3.3), ("▁ab", -4.5)]]]
    model, scores = unigram.Unigram(pieces), {p: s for p, s, kind in pieces if kind == "normal"}

    def best(word):
        return max([scores[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores], default=-1e9) \
            if word else 0.0

    for n in range(128):
        word = "".join("ab"[n >> k & 1] for k in range(7))
        ids = model.encode([word])[0]
        assert sum(model.score[ids]) == pytest.approx(best("▁" + word))
        assert model.decode(ids) == word
    for text in ["", " ", "  a  b ", "漢字 a\nb"]:
        assert model.decode(model.encode([text])[0]) == text


def test_pieces_decode_to_their_texts(spark, odd_docs, no_docs):
    pieces = spark.sparkContext.broadcast(tuple(unigram.read_pieces(byte_bpe.vocabulary_path(None, queries.PIECES))))
    got = unigram.piece_digests(odd_docs, pieces).collect()
    assert len(got) == 11 and {r.doc_id for r in got if not r.round_trip} == {8}  # it holds the marker itself
    assert unigram.piece_digests(no_docs, pieces).count() == 0


def test_packing_takes_the_tightest_bin_that_fits():
    assert packing.best_fit([6, 5, 4, 3, 1], [0, 1, 2, 0, 3], [-1] * 5, 10) == [0, 1, 0, 1, 1]
    assert packing.best_fit([5, 5, 5], [-1] * 3, [0, 0, 1], 10) == [0, 1, 0]


def test_packed_sequences_keep_every_byte(odd_docs, no_docs):
    got = queries.pack_documents(odd_docs).toPandas()
    assert got["size"].sum() == sum(len((r.text or "").encode()) for r in odd_docs.collect())
    assert got.groupby(["block", "bin"])["size"].sum().max() <= queries.SEQUENCE_BYTES
    assert queries.pack_documents(no_docs).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1_500, 16)).round(3)
    points[100:160] = points[7]  # many equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(2_000, None), (2_001, [0.0] * 16), (2_002, [float("nan")] * 16), (2_003, [None] * 16), (2_004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).toPandas()
    hits = 0
    for q in range(0, 1_500, 20):
        scores = (points * points[q]).sum(axis=1).round(9)
        scores[q] = -np.inf
        found = got[got["query_id"] == q].sort_values("rank")
        assert len(found) == 10 and (found["score"].diff().dropna() <= 0).all()
        hits += len({*np.lexsort((np.arange(1_500), -scores))[:10]} & {*found["vec_id"]})
    assert hits / 750 >= 0.9 and got["vec_id"].max() < 1_500
    assert neighbours.nearest(vectors.where("false"), vectors, 10).count() == 0
    assert neighbours.nearest(vectors.where("vec_id < 3"), vectors.where("vec_id = 0"), 10).count() == 2


def test_a_full_shard_is_searched_well():
    """Clustered vectors of one full shard: nine in ten of the true neighbours are found, and paths lead to every node."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(200, 32))
    points = neighbours._level(centres[rng.integers(200, size=neighbours.SHARD)] + 0.4 * rng.normal(size=(neighbours.SHARD, 32)))
    graph, entry = neighbours.build_graph(points)
    goals = points[::400].copy()
    goals[:, -1] = 0
    found, _ = neighbours._search(points, graph, goals, entry, neighbours.SEARCH_BEAM)
    true = np.argsort(((goals[:, None] - points) ** 2).sum(axis=2), axis=1)[:, :20]
    assert np.mean([len(set(f) & set(t)) / 20 for f, t in zip(found.tolist(), true.tolist())]) >= 0.9
    reached, new = {entry}, {entry}
    while new:
        new = {x for x in graph[list(new)].ravel().tolist() if x >= 0} - reached
        reached |= new
    assert len(reached) == len(points)


def test_nodes_that_nothing_links_to_are_linked():
    points = np.arange(12, dtype=np.float32)[:, None]
    lost = np.full((13, 2), -1)
    graph = neighbours._all_reached(points, lost, 4)
    assert sorted(x for x in graph.ravel().tolist() if x >= 0) == [i for i in range(12) if i != 4]


def test_languages_on_held_out_documents(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.01")
    got = queries.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    held = got.where("held_out and lang is not null")
    assert held.where("lang = lang_pred").count() >= 0.98 * held.count()
    model = language.train(odd_docs)
    found = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert all(found[i].lang_pred == "und" and found[i].rejected for i in (1, 2, 3)) and found[6].lang_pred == "en"
    assert language.identify(odd_docs, language.train(no_docs)).where("lang_pred = 'und'").count() == 11


def test_quality_on_held_out_documents(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.01")
    got = queries.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held = got.where("held_out")
    assert held.where("quality = predicted").count() >= 0.95 * held.count()
    labels = spark.createDataFrame([(4, 1), (6, 1), (9, None)], "doc_id bigint, quality int")
    for docs in (odd_docs, no_docs):
        described = quality.describe(docs)
        scores = quality.score(odd_docs.transform(quality.describe), quality.train(described, labels)).collect()
        assert len(scores) == 11 and all(0 <= r.score <= 1 for r in scores)


def test_signs_are_no_letters_and_long_texts_are_counted_in_parts(monkeypatch):
    model = language.LanguageModel(["x"], np.ones((language.BUCKETS, 1), np.float32), np.zeros(1), 0.0)
    assert [model.predict(t)[0] for t in ("½ ½", "①②", "12 _", "½a", "漢")] == ["und", "und", "und", "x", "x"]
    text = "één Text mit Wörtern " * 30
    whole = language.subword_counts(text)
    monkeypatch.setattr(language, "STRETCH", 7)
    assert all((a == b).all() for a, b in zip(whole, language.subword_counts(text)))
