"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period ``q`` that cannot be made
longer and holds the period at least four times.  Runs are found on a grammar
of the text, not on the text itself:

1. Re-Pair turns the words into a grammar: it replaces the most frequent pair
   of neighbouring symbols by a new symbol until no pair is left twice.  Pairs
   that do not touch are replaced in the same pass.  What remains is halved
   into a balanced tree, so that every symbol has two parts.
2. Every run crosses the boundary between the parts of exactly one symbol that
   covers it.  So each symbol is searched once, for runs across its own
   boundary, however often it occurs.
3. The runs found are carried to all places of their symbol.  A run that was cut
   at the symbol's edge lies inside a longer one and is merged into it.

All steps work on arrays over many documents at once.  Words are compared
through two fingerprints of 31 bits each, so a run is wrong with a chance of
about one in 10^18 a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.frames import by_batch, texts

MIN_LENGTH = 6
MIN_REPEATS = 4
#: Words handled together; a longer text is handled alone.
GROUP_WORDS = 200_000
#: Pairs of a symbol and a period tried at once.
PART_PAIRS = 2_000_000
PRIME = np.uint64(2**31 - 1)
BASES = (1_000_003_019, 1_618_033_999)


def _disjoint(priority: np.ndarray) -> np.ndarray:
    """Which pairs to replace: no overlaps, higher priorities first, every second one of equal neighbours."""
    before, after = np.append(0, priority[:-1]), np.append(priority[1:], 0)
    at = np.arange(len(priority))
    first = np.maximum.accumulate(np.where(priority != before, at, 0))
    shifted = (before > priority)[first]
    return (priority > 0) & ((at - first + shifted) % 2 == 0) & (after <= priority)


def grammar(words: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Derivation of every text: columns ``symbol, start, middle, stop``, one row per place of a symbol.

    ``words`` are word ids, ``docs`` the ascending number of each word's text.
    Symbols are not shared between texts.
    """
    n = len(words)
    symbols = np.unique(docs * (words.max(initial=0) + 1) + words, return_inverse=True)[1]
    row = np.arange(n)
    live = np.stack([symbols, docs, row, row + 1])
    count, places, done = n, [], []
    rng = np.random.default_rng(7)

    def replace(chosen: np.ndarray, names: np.ndarray) -> None:
        nonlocal live
        at = np.flatnonzero(chosen)
        places.append(np.stack([names, live[2, at], live[2, at + 1], live[3, at + 1]], 1))
        live[0, at], live[3, at] = names, live[3, at + 1]
        live = np.delete(live, at + 1, 1)

    while live.shape[1] > 1:
        symbol, doc = live[:2]
        same = doc[1:] == doc[:-1]
        _, pair, times = np.unique(np.where(same, symbol[:-1] * count + symbol[1:], -1), return_inverse=True,
                                   return_counts=True)
        often = same & (times[pair] > 1)
        open_ = np.zeros(doc[-1] + 1, bool)
        open_[doc[:-1][often]] = True
        if not open_.all():  # texts without repeated pairs leave
            stays = open_[doc]
            done.append(live[:, ~stays])
            live = live[:, stays]
            inner = stays[:-1] & stays[1:]
            joints = np.flatnonzero(stays)[:-1]
            pair, often = pair[joints], often[joints] & inner[joints]
        if not often.any():
            break
        rank = rng.permutation(len(times))
        chosen = _disjoint(np.where(often, times[pair] * len(times) + rank[pair], 0))
        _, names = np.unique(pair[chosen], return_inverse=True)
        replace(chosen, names + count)
        count += int(names.max()) + 1
    live = np.concatenate([*done, live], 1)
    live = live[:, np.argsort(live[2])]
    while True:  # halve what is left
        doc, at = live[1], np.arange(live.shape[1])
        begins = np.append(True, doc[1:] != doc[:-1])
        offset = at - np.maximum.accumulate(np.where(begins, at, 0))
        chosen = (offset[:-1] % 2 == 0) & ~begins[1:]
        if not chosen.any():
            break
        found = int(chosen.sum())
        replace(chosen, np.arange(count, count + found))
        count += found
    return np.concatenate(places) if places else np.zeros((0, 4), np.int64)


class Fingerprints:
    """Equality of stretches that lie ``q`` words apart."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for base in BASES:
            power = np.ones(1, np.uint64)
            while len(power) <= len(words):
                step = np.uint64(pow(base, len(power), int(PRIME)))
                power = np.append(power, power * step % PRIME)
            terms = (words.astype(np.uint64) + np.uint64(1)) * power[:len(words)] % PRIME
            self.sums.append(np.append(np.uint64(0), np.cumsum(terms)) % PRIME)
            self.powers.append(power)

    def equal(self, i: np.ndarray, q: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``i`` equal those from ``i + q``."""
        same = np.ones(len(i), bool)
        for sums, power in zip(self.sums, self.powers):
            left = (sums[i + length] + PRIME - sums[i]) % PRIME * power[q] % PRIME
            same &= left == (sums[i + q + length] + PRIME - sums[i + q]) % PRIME
        return same

    def reach(self, i: np.ndarray, q: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words, ``most`` at most, repeat after ``q`` words going on from ``i`` (or back from it)."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(i - middle if back else i, q, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _periods(most: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs ``(r, 1) ... (r, most[r])`` of all rows ``r``, in parts that fit memory."""
    before = np.cumsum(most) - most
    part = before // PART_PAIRS
    for rows in np.split(np.arange(len(most)), np.flatnonzero(part[1:] != part[:-1]) + 1):
        row = np.repeat(rows, most[rows])
        yield row, np.arange(len(row)) - (before[row] - before[rows[0]]) + 1


def find_runs(words: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """All runs of the texts: columns ``start, stop, period``, by start, then period."""
    places = grammar(words, docs)
    places = places[places[:, 3] - places[:, 1] >= MIN_LENGTH]
    if not len(places):
        return np.zeros((0, 3), np.int64)
    places = places[np.argsort(places[:, 0], kind="stable")]
    _, first, times = np.unique(places[:, 0], return_index=True, return_counts=True)
    _, start, middle, stop = places[first].T
    prints, found = Fingerprints(words), []
    # A long run has two periods on one side of the boundary at least.
    for left in (True, False):
        most = np.minimum((stop - start) // MIN_REPEATS, (middle - start if left else stop - middle) // 2)
        for symbol, q in _periods(most):
            at = middle[symbol] - (q if left else 0)  # words from here on equal those q further on
            hit = (words[at] == words[at + q]) & (words[at - 1] == words[at - 1 + q])
            symbol, q, at = symbol[hit], q[hit], at[hit]
            hit = prints.equal(at - q if left else at, q, q)
            symbol, q, at = symbol[hit], q[hit], at[hit]
            begin = at - prints.reach(at, q, at - start[symbol], True)
            end = at + q + prints.reach(at, q, stop[symbol] - q - at, False)
            found.append(np.stack([symbol, begin, end, q], 1))
    symbol, begin, end, q = np.concatenate(found).T
    long = end - begin >= np.maximum(MIN_LENGTH, MIN_REPEATS * q)
    symbol, begin, end, q = symbol[long], begin[long], end[long], q[long]
    each = np.repeat(np.arange(len(q)), times[symbol])  # every place of the symbol
    nth = np.arange(len(each)) - np.repeat(np.cumsum(times[symbol]) - times[symbol], times[symbol])
    shift = places[first[symbol[each]] + nth, 1] - start[symbol[each]]
    begin, end, q = begin[each] + shift, end[each] + shift, q[each]
    order = np.lexsort((-end, begin, q))
    begin, end, q = begin[order], end[order], q[order]
    reach = q * (len(words) + 1) + end
    longest = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1]) if len(q) else np.zeros(0, bool)
    begin, end, q = begin[longest], end[longest], q[longest]
    order = np.lexsort((q, end, begin))
    begin, end, q = begin[order], end[order], q[order]
    smallest = np.ones(len(q), bool)
    smallest[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([begin, end, q], 1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(texts_words: list[list[bytes]]) -> list[dict]:
    """Runs and collapsed text of some documents' words."""
    sizes = np.array([len(w) for w in texts_words])
    begins = np.cumsum(sizes) - sizes
    flat = [word for words in texts_words for word in words]
    ids = pa.array(flat, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(ids, np.repeat(np.arange(len(sizes)), sizes))
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    cuts = np.searchsorted(runs[:, 0], np.append(begins, len(flat)))
    out = []
    for i, words in enumerate(texts_words):
        mine = runs[cuts[i]:cuts[i + 1]] if len(words) else runs[:0]
        if len(mine):
            words = [words[k] for k in np.flatnonzero(kept[begins[i]:begins[i] + len(words)])]
        out.append({"runs": [{"start": a - begins[i], "length": b - a, "period": q} for a, b, q in mine],
                    "collapsed": b" ".join(words)})
    return out


def runs(docs: DataFrame) -> DataFrame:
    """Every document's runs and what is left when each keeps only its first period.

    ``docs`` needs ``doc_id, text``.  Words are split at ASCII white space and
    numbered from 0.  Columns: ``doc_id``; ``runs``, an array of ``start,
    length, period`` in words, by start, then period; ``collapsed``, the words
    outside the repetitions, joined by single spaces.  A null or empty text has
    no runs and an empty ``collapsed``; repeated rows give repeated results.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"

    def make():
        def step(batch: pa.RecordBatch) -> dict:
            out, group, size = [], [], 0
            for text in batch.column("text").cast(pa.large_binary()):
                words = text.as_py().split()
                if group and size + len(words) > GROUP_WORDS:
                    out += _describe(group)
                    group, size = [], 0
                group.append(words)
                size += len(words)
            out += _describe(group) if group else []
            return {"doc_id": batch.column("doc_id"), "runs": [o["runs"] for o in out],
                    "collapsed": pa.array([o["collapsed"] for o in out], pa.binary())}
        return step

    return by_batch(texts(docs), make, schema)


def digests(found: DataFrame) -> DataFrame:
    """The number of runs, the longest one and hashes of the runs and the collapsed text, per document.

    Of equally long runs, the one that starts first counts, then the one with
    the smaller period.  Without runs, its columns are null.
    """
    longest = F.expr("""aggregate(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>),
                                  (best, run) -> if(best is null or run.length > best.length, run, best))""")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
