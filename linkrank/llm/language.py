"""Language identification with averaged subword embeddings.

Every text is a bag of hashed three- and four-byte subwords.  Their embeddings
are averaged and classified by a linear softmax, trained with stochastic
gradient descent on a bounded sample.  A part of that sample, kept from the
training, sets the softmax temperature and the score below which a prediction
is best rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.frames import by_batch, filter_side, texts, written

BUCKETS = 1 << 14
#: Bytes of a text whose subwords are counted at once.
STRETCH = 1 << 20
#: Rows of each language that the training sample takes at least, where there are so many.
LEAST_ROWS = 50


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of a text's three- and four-byte subwords and how often each occurs; white space marks word ends."""
    raw = f" {text.lower()}  ".encode("utf-8", "replace")
    counts = np.zeros(BUCKETS, np.int64)
    for begin in range(0, len(raw) - 3, STRETCH):
        b = np.frombuffer(raw[begin:begin + STRETCH + 3], np.uint8).astype(np.uint32)
        three = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16)
        four = three | b[3:] << np.uint32(24)
        grams = np.concatenate([three * np.uint32(2654435761), four * np.uint32(2246822519) + np.uint32(97)])
        counts += np.bincount(grams >> np.uint32(32 - 14), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LanguageModel:
    """``weights`` holds every bucket's embedding already multiplied with the softmax layer."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    rejected_below: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        buckets, counts = subword_counts(text)
        p = _softmax((counts / counts.sum()) @ self.weights[buckets].astype(np.float64) + self.bias)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(labelled: DataFrame, most: int = 3_000, width: int = 16, steps: int = 800) -> LanguageModel:
    """Fit on about ``most`` rows of ``doc_id, text, lang``, chosen by a hash of ``doc_id``; rare languages
    come with ``LEAST_ROWS`` or all of their rows.

    Rows without a language or letters are left out.  Never more than twice
    ``most`` bags of at most 16,384 buckets reach the driver.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = filter_side(written(rows.groupBy("lang").agg(F.count("*").alias("rows_of_lang")), "languages"))
    total = sizes.agg(F.sum("rows_of_lang")).first()[0] or 1
    share = F.greatest(F.lit(most / total), LEAST_ROWS / F.col("rows_of_lang"))
    rows = rows.select("doc_id", "text", "lang").join(sizes, "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).limit(2 * most)

    def bags():
        def step(batch):
            found = [subword_counts(t) for t in batch["text"].to_pylist()]
            return {"lang": batch["lang"], "ids": [i.astype("<u2").tobytes() for i, _ in found],
                    "shares": [(n / n.sum()).astype("<f4").tobytes() for _, n in found]}
        return step

    got = by_batch(rows.where(F.col("text").rlike(r"\p{L}")).select("lang", "text"), bags,
                   "lang string, ids binary, shares binary").toArrow()
    return _fit(got, width, steps)


def _fit(bags: pa.Table, width: int, steps: int) -> LanguageModel:
    names = bags["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 0.0)
    ids = [np.frombuffer(x, "<u2") for x in bags["ids"].to_pylist()]
    shares = [np.frombuffer(x, "<f4") for x in bags["shares"].to_pylist()]
    goal = np.searchsorted(languages, names)
    rng = np.random.default_rng(5)
    order = rng.permutation(len(names))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    embed = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (width, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)

    def dense(part: np.ndarray) -> np.ndarray:
        x = np.zeros((len(part), BUCKETS), np.float32)
        for k, i in enumerate(part):
            x[k, ids[i]] = shares[i]
        return x

    epochs = max(1, round(32 * steps / max(1, len(used))))
    for epoch in range(epochs):
        rate = 200.0 * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            if not len(part):
                continue
            x = dense(part)
            mean = x @ embed
            slope = _softmax(mean @ layer + bias)
            slope[np.arange(len(part)), goal[part]] -= 1
            slope /= len(part)
            down = slope @ layer.T
            layer -= rate * 0.005 * (mean.T @ slope)
            bias -= rate * 0.005 * slope.sum(axis=0)
            embed -= rate * (x.T @ down)
    weights = embed @ layer
    warmth, least = _calibrate(np.concatenate([dense(p) @ weights for p in np.array_split(held, len(held) // 64 + 1)])
                               + bias, goal[held])
    return LanguageModel(languages, (weights / warmth).astype(np.float32), bias / warmth, least)


def _calibrate(logits: np.ndarray, goal: np.ndarray, wanted: float = 0.99) -> tuple[float, float]:
    """Temperature of the least log loss, and the lowest score from which ``wanted`` of the predictions are right.

    The limit is 0 where that holds for all of them.
    """
    if not len(goal):
        return 1.0, 0.0
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(goal)), goal] + 1e-9).mean() for t in grid]
    warmth = float(grid[int(np.argmin(loss))])
    p = _softmax(logits / warmth)
    order = np.argsort(-p.max(axis=1))
    right = np.cumsum(p.argmax(axis=1)[order] == goal[order]) / np.arange(1, len(goal) + 1)
    good = np.flatnonzero(right >= wanted)
    if len(good) and good[-1] == len(goal) - 1:
        return warmth, 0.0
    return warmth, float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Texts that are null or hold no letter are ``und`` with score 0 and
    rejected; so is every text whose score is below the model's limit, with
    its likeliest language still named.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shipped.value

        def step(batch):
            found = [model.predict(t) for t in batch["text"].to_pylist()]
            return {"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found], "score": [s for _, s in found],
                    "rejected": [x == "und" or s < model.rejected_below for x, s in found]}
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_batch(texts(docs), make, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
