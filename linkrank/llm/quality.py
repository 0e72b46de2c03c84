"""Document quality by a regularised quadratic discriminant.

A text is described by transformed statistics of its characters, words and
lines.  Each class is a Gaussian whose covariance is shrunk towards the
covariance of all rows and its diagonal.  The score is the calibrated
difference of the two log densities, computed with cached Cholesky factors.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.frames import by_batch, texts, written

#: Byte classes counted in every text.
CLASSES = {"upper": range(65, 91), "digit": range(48, 58), "space": (32, 9), "line": (10, 13),
           "stop": b".,;:'\"-()?", "mark": b"!", "table": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~"}
N_FEATURES = len(CLASSES) + 9
TABLE = np.zeros((256, len(CLASSES)))
for _k, _codes in enumerate(CLASSES.values()):
    TABLE[list(_codes), _k] = 1


def features(text: str) -> np.ndarray:
    """Transformed statistics of a whole text; all finite, also for an empty one."""
    raw = text.encode("utf-8", "replace")
    n = len(raw)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    seen, m = Counter(words), max(1, len(words))
    shares = counts @ TABLE / max(1, n)
    p = counts[counts > 0] / max(1, n)
    again = sum(a == b for a, b in zip(words, words[1:])) / m
    return np.concatenate([np.sqrt(shares), [
        np.log1p(n), np.log1p(len(words)), np.log1p((n - counts[32]) / m), np.log((len(seen) + 1) / (m + 1)),
        np.sqrt(max(seen.values(), default=0) / m), np.sqrt(again), -(p * np.log(p)).sum(),
        np.sqrt(1 - len(set(lines)) / max(1, len(lines))), np.log1p(len(words) / max(1, len(lines)))]])


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id, x`` with the statistics of every text; null counts as empty."""
    def make():
        return lambda batch: {"doc_id": batch["doc_id"],
                              "x": [features(t).astype(np.float32) for t in batch["text"].to_pylist()]}
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_batch(texts(docs), make, f"doc_id {kind}, x array<float>")


@dataclass
class QualityModel:
    """Centres, Cholesky factors and offsets of both classes, and the calibration of their difference."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    inverse: list[np.ndarray]
    offset: list[float]
    slope: float = 1.0
    shift: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0."""
        z = (x - self.centre) / self.scale
        one, two = (o - 0.5 * (((z - m) @ i.T) ** 2).sum(axis=1)
                    for m, i, o in zip(self.means, self.inverse, self.offset))
        return np.sign(two - one) * np.log1p(np.abs(two - one))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(x) + self.shift, -40, 40)))


def train(described: DataFrame, labels: DataFrame, shrink: float = 0.05, most: int = 20_000) -> QualityModel:
    """Fit on ``doc_id, x`` rows joined with ``doc_id, quality`` (0 or 1; others are ignored).

    Means and covariances cover all labelled rows: every task sends one row of
    sums per class.  Only the final calibration uses a sample, of about
    ``most`` rows chosen by a hash of ``doc_id``.
    """
    rows = written(described.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id"), "labelled")

    def summed(batches):
        import pyarrow as pa

        total = np.zeros((2, 1 + N_FEATURES + N_FEATURES ** 2))
        for batch in batches:
            x, y = _matrix(batch["x"]), batch["quality"].to_numpy()
            for k in (0, 1):
                part = x[y == k]
                total[k] += np.concatenate([[len(part)], part.sum(axis=0), (part.T @ part).ravel()])
        yield pa.RecordBatch.from_pydict({"k": [0, 1], "sums": [t.tolist() for t in total]},
                                         schema=pa.schema([("k", pa.int32()), ("sums", pa.list_(pa.float64()))]))

    sums = np.zeros((2, 1 + N_FEATURES + N_FEATURES ** 2))
    for k, part in rows.select("x", "quality").mapInArrow(summed, "k int, sums array<double>").toLocalIterator():
        sums[k] += part
    model = _discriminant(sums, shrink)
    share = min(1.0, most / max(1.0, sums[:, 0].sum()))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).select(
        "x", "quality").limit(2 * most).toArrow()
    if len(sample) and sums[:, 0].min() > 0:
        model.slope, model.shift = _logistic(model.difference(_matrix(sample["x"].combine_chunks())),
                                             sample["quality"].to_numpy())
    elif sums[:, 0].sum():
        model.slope, model.shift = 0.0, 5.0 if sums[1, 0] else -5.0
    return model


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, N_FEATURES)


def _discriminant(sums: np.ndarray, shrink: float) -> QualityModel:
    n, p = sums[:, 0], N_FEATURES
    total = sums.sum(axis=0)
    centre = total[1:p + 1] / max(1.0, total[0])
    pooled = total[p + 1:].reshape(p, p) / max(1.0, total[0]) - np.outer(centre, centre)
    scale = np.sqrt(np.maximum(np.diag(pooled), 1e-6))
    pooled = pooled / np.outer(scale, scale)
    means, inverse, offset = [], [], []
    for k in (0, 1):
        mean = sums[k, 1:p + 1] / max(1.0, n[k]) if n[k] else centre
        own = sums[k, p + 1:].reshape(p, p) / max(1.0, n[k]) - np.outer(mean, mean)
        own = own / np.outer(scale, scale)
        trust = n[k] / (n[k] + 5 * p) * (1 - shrink)  # few rows lean on all rows
        cov = trust * own + (1 - trust) * (0.5 * pooled + 0.5 * np.eye(p)) + 1e-3 * np.eye(p)
        factor = np.linalg.cholesky(cov)
        means.append((mean - centre) / scale)
        inverse.append(np.linalg.inv(factor))
        offset.append(float(np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(factor)).sum()))
    return QualityModel(centre, scale, means, inverse, offset)


def _logistic(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, by Newton steps with a small ridge."""
    w, x = np.array([1.0, 0.0]), np.stack([z, np.ones_like(z)], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w = w - np.linalg.solve(bend, x.T @ (p - y) + 1e-2 * (w - [1.0, 0.0]))
    return float(max(w[0], 0.0)), float(w[1])


def score(described: DataFrame, model: QualityModel, accept: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``accept`` on)."""
    shipped = described.sparkSession.sparkContext.broadcast(model)

    def make():
        def step(batch):
            scores = shipped.value.score(_matrix(batch["x"]))
            return {"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= accept).astype(np.int32)}
        return step

    kind = described.schema["doc_id"].dataType.simpleString()
    return by_batch(described.select("doc_id", "x"), make, f"doc_id {kind}, score double, predicted int")
