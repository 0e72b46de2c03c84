"""The pipeline's stages over small and odd tables: what each keeps and cuts."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_take_odd_rows(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.001")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        got = stage(spark, odd_docs, folder)
        assert got.columns == odd_docs.columns and 0 < got.count() <= odd_docs.count()
        assert stage(spark, no_docs, folder).count() == 0
    assert corpus_pipeline.good_quality(spark, no_docs, folder).count() == 0


def test_one_document_of_equal_and_near_texts_stays(spark, sentence, odd_docs):
    text = sentence(200)
    rows = [(1, text), (2, text.upper()), (3, "x " + text), (4, sentence(200)), (4, None), (5, ""), (6, "short"), (6, "short")]
    docs = spark.createDataFrame([(i, t, *[None] * 6) for i, t in rows], odd_docs.schema)
    equal = corpus_pipeline.one_of_equal_texts(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in equal.collect()) == sorted([rows[1], rows[2], rows[3], rows[5], rows[6]])
    near = corpus_pipeline.one_of_near_copies(spark, equal, "")
    assert sorted(r.doc_id for r in near.collect()) == [2, 4, 5, 6]


def test_passages_of_fifty_words_are_cut(spark, sentence, odd_docs):
    """A passage of 60 words leaves both texts; one of 20 words stays."""
    long, short, own = sentence(60), sentence(20), [sentence(90) for _ in range(3)]
    rows = [(1, f"{own[0]} � {long}."), (2, f"{long}! {own[1]}"), (3, f"{own[2]} {short}"), (4, f"{short} {own[0][:100]}"), (5, None)]
    docs = spark.createDataFrame([(i, t, *[None] * 6) for i, t in rows], odd_docs.schema)
    got = {r.doc_id: r for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert got[1].text == f"{own[0]} � ." and got[2].text == f"! {own[1]}"
    assert [got[i].text for i in (3, 4, 5)] == [t for _, t in rows[2:]]
    assert got[2].n_chars == len(got[2].text)


def test_whole_pipeline(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 0
