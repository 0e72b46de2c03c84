"""Removal of long passages that occur more than once, by suffix arrays of shards.

A passage counts when a string of 400 bytes (or another length) also starts
anywhere else.  Every such window of a text names an anchor, its smallest
hashed 32-byte string, so equal windows name equal anchors wherever they stand.  Neighbouring windows
with one anchor form a context.

* Anchors met once have no repeats, and their text is read no further.
* Contexts met twice as a whole are repeated throughout.
* Other contexts of one anchor come together in a shard, whose suffix array
  shows which of their windows occur twice.
* An anchor with very many different contexts is dealt out: its contexts are
  cut into ones of fewer windows, grouped by all bytes these have in common,
  until groups are small or contexts are single windows that need only counting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linkrank.llm.frames import by_batch, filter_side, texts, written
from linkrank.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 400
GRAM = 32
#: Texts are scanned in stretches of this many windows.
STRETCH = 1 << 22
POSITION = np.uint64((1 << 23) - 1)
#: Bytes a shard's suffix array covers, and contexts an anchor may bring to it.
SHARD, TOGETHER = 1 << 20, 1_000
#: Windows a context keeps each time its anchor is dealt out.
NARROWER = (48, 6, 1)

CONTEXT = "key bigint, digest bigint, doc_id {kind}, mark bigint, first bigint, n_windows int, anchor int"


def _gram_hashes(raw: bytes) -> np.ndarray:
    n = len(raw) - GRAM + 1
    h = np.zeros(n, np.uint64)
    for k in range(0, GRAM, 8):
        h = (h ^ np.ndarray((n,), "<u8", raw, k, (1,))) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def contexts(raw: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window, number of windows and anchor offset of every context of a text."""
    n = len(raw) - length + 1
    if n < 1:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int32, np.int32))
    parts = []
    for begin in range(0, n, STRETCH):
        piece = raw[begin:begin + STRETCH + length - 1] if n > STRETCH else raw
        h = _gram_hashes(piece)
        at = _smallest((h & ~POSITION) | np.arange(len(h), dtype=np.uint64), length - GRAM + 1) & POSITION
        first = np.flatnonzero(np.diff(at, prepend=POSITION))
        anchor = at[first].astype(np.int64)
        parts.append((h[anchor.astype(np.int64)].view(np.int64), first + begin,
                      np.diff(first, append=len(at)).astype(np.int32), (anchor - first).astype(np.int32)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[:n - width + 1], upto[width - 1:n])


def _all_contexts(docs: DataFrame, kind: str, length: int) -> DataFrame:
    def make():
        import xxhash

        def step(batch):
            found = []
            for text in batch["text"].to_pylist():
                raw = text.encode("utf-8", "replace")
                key, first, n, anchor = contexts(raw, length)
                ends = (first + n + (length - 1)).tolist()
                found.append((key, np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), ends)),
                                               np.uint64, len(key)).view(np.int64), first, n, anchor))
            if not found:
                found = [tuple(np.empty(0, np.int64) for _ in range(5))]
            rows = pa.array(np.repeat(np.arange(batch.num_rows), [len(f[0]) for f in found][:batch.num_rows]))
            key, digest, first, n, anchor = (np.concatenate(x) for x in zip(*found))
            return {"key": key, "digest": digest, "doc_id": batch["doc_id"].take(rows), "mark": batch["mark"].take(rows),
                    "first": first, "n_windows": n, "anchor": anchor}
        return step

    return by_batch(_marked(docs).where(F.octet_length("text") >= length), make, CONTEXT.format(kind=kind))


def _marked(docs: DataFrame, *more: str) -> DataFrame:
    """Texts with a digest, which tells rows apart that share a ``doc_id``."""
    return texts(docs, *more).withColumn("mark", F.xxhash64("text"))


def _sorted_out(rows: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Contexts repeated as a whole, and one of each kind where an anchor has several.

    The latter carry ``kinds``, the number of different contexts of the anchor.
    """
    names = [c for c in rows.columns if c not in ("key", "digest")]
    keys = written(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "keys")
    rows = written(rows.join(keys, "key"), "shared-anchors")
    narrow = ["doc_id", "mark", "first"]
    kinds = written(rows.groupBy("key", "digest").agg(F.count("*").alias("n"), F.min(F.struct(*narrow)).alias("one")),
                    "kinds")
    whole = rows.join(kinds.where("n > 1").select("key", "digest"), ["key", "digest"], "left_semi")
    several = written(kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1"), "several")
    one = kinds.join(several, "key").select("key", "digest", "kinds", "one")
    apart = rows.join(one, ["key", "digest"]).where(F.equal_null(F.struct(*narrow), F.col("one")))
    return whole.select("doc_id", "mark", F.col("first").alias("begin"),
                        (F.col("first") + F.col("n_windows") + (length - 1)).alias("end")), \
        apart.select("key", "digest", *names, "kinds")


def _searched(rows: DataFrame, kind: str, length: int) -> DataFrame:
    """Repeated stretches inside contexts, from suffix arrays over whole anchors."""
    def run(batches):
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("key", "doc_id", "mark", "first", "bytes"))):
                if row[0] != last and size >= SHARD:
                    yield _spans(held, kind_type, length)
                    held, size = [], 0
                held.append(row[1:])
                size += len(row[-1]) + 1
                last = row[0]
        if held:
            yield _spans(held, kind_type, length)

    kind_type = to_arrow_type(rows.schema["doc_id"].dataType)
    ordered = rows.select("key", "doc_id", "mark", "first", "bytes").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, f"doc_id {kind}, mark bigint, begin bigint, end bigint")


def _spans(held: list[tuple], kind: pa.DataType, length: int) -> pa.RecordBatch:
    """Byte ranges of the given contexts that also occur elsewhere among them."""
    sizes = np.fromiter((len(h[-1]) for h in held), np.int64, len(held))
    text = np.frombuffer(b"\xff".join(h[-1] for h in held) + b"\xff", np.uint8)  # a byte that UTF-8 never has
    start = np.concatenate([[0], np.cumsum(sizes + 1)])
    order = suffix_array(text)
    before = common_prefixes(text, order)
    both = before.copy()
    both[order[:-1]] = np.maximum(both[order[:-1]], before[order[1:]])
    owner = np.repeat(np.arange(len(held)), sizes + 1)
    offset = np.arange(len(text)) - start[owner]
    found = np.flatnonzero((both >= length) & (offset <= sizes[owner] - length))
    new = np.append(True, (np.diff(found) != 1) | (np.diff(owner[found]) != 0))[:len(found)]
    heads, tails = found[new], found[np.append(new[1:], True)[:len(found)]]
    who = owner[heads]
    first = np.fromiter((h[2] for h in held), np.int64, len(held))[who]
    return pa.RecordBatch.from_arrays([
        pa.array([held[i][0] for i in who.tolist()], kind), pa.array([held[i][1] for i in who.tolist()], pa.int64()),
        pa.array(first + offset[heads]), pa.array(first + offset[tails] + length)],
        names=["doc_id", "mark", "begin", "end"])


def _narrowed(rows: DataFrame, width: int, kind: str, length: int) -> DataFrame:
    """Cut contexts into ones of ``width`` windows, keyed by the bytes that all their windows share."""
    def make():
        import xxhash

        def step(batch):
            out = {c: [] for c in ("key", "digest", "doc_id", "mark", "first", "n_windows", "anchor", "bytes")}
            for who, mark, first, n, anchor, raw in zip(*(batch[c].to_pylist() for c in (
                    "doc_id", "mark", "first", "n_windows", "anchor", "bytes"))):
                for block in range((anchor - n + 1) // width, anchor // width + 1):
                    # windows that start between `block * width` and one less than the next multiple before the anchor
                    low, high = max(0, anchor - (block + 1) * width + 1), min(n - 1, anchor - block * width)
                    core = raw[max(0, anchor - block * width):anchor - (block + 1) * width + 1 + length]
                    own = raw[low:high + length]
                    for c, v in zip(out, (xxhash.xxh3_64_intdigest(core, block), xxhash.xxh3_64_intdigest(own), who, mark,
                                          first + low, high - low + 1, anchor - low, own)):
                        out[c].append(v)
            for c in ("key", "digest"):
                out[c] = np.array(out[c], np.uint64).view(np.int64)
            return out
        return step

    return by_batch(rows.select("doc_id", "mark", "first", "n_windows", "anchor", "bytes"), make,
                    CONTEXT.format(kind=kind) + ", bytes binary")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``mark`` and ``repeats``: the maximal byte ranges of a text that occur elsewhere.

    Texts without any are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    whole, apart = _sorted_out(written(_all_contexts(docs, kind, length), "contexts"), length)
    apart = written(apart.select(*[F.col(c).alias(f"c_{c}") for c in apart.columns]), "open-contexts")
    raw = F.substring(F.col("text").cast("binary"), (F.col("c_first") + 1).cast("int"),
                      F.col("c_n_windows") + (length - 1))
    marks = filter_side(written(apart.select(F.col("c_mark").alias("mark")).distinct(), "open-marks"))
    rows = written(_marked(docs).join(marks, "mark", "left_semi").join(apart, F.equal_null("doc_id", "c_doc_id") & (F.col("mark") == F.col("c_mark")))
                   .select(*[F.col(c).alias(c[2:]) for c in apart.columns], raw.alias("bytes")), "open-texts")
    spans = written(whole, "whole")
    for width in (*NARROWER, 0):
        spans = spans.union(_searched(rows.where(F.col("kinds") <= TOGETHER), kind, length))
        crowded = rows.where(F.col("kinds") > TOGETHER)
        if not width or crowded.isEmpty():
            break
        whole, rows = _sorted_out(written(_narrowed(crowded, width, kind, length), "narrowed"), length)
        spans, rows = spans.union(whole), written(rows, "open-texts")

    def merged():
        def step(batch):
            out = []
            for ranges in batch["ranges"].to_pylist():
                joined = []
                for r in sorted(ranges, key=lambda r: r["begin"]):
                    if joined and r["begin"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], r["end"])
                    else:
                        joined.append(r)
                out.append(joined)
            return {"doc_id": batch["doc_id"], "mark": batch["mark"], "repeats": out}
        return step

    ranges = spans.groupBy("doc_id", "mark").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    return written(by_batch(ranges, merged, f"doc_id {kind}, mark bigint, repeats array<struct<begin:bigint,end:bigint>>"),
                   "repeats")


def whole_characters(ranges: Column, raw: Column) -> Column:
    """Byte ranges of a UTF-8 text, widened to take in characters that they cut apart."""
    # Only the first byte of a character is below 0x80 or above 0xBF.
    inside = lambda at: F.substring(raw, (at + 1).cast("int"), 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))

    def moved(at: Column, way: int) -> Column:
        for _ in range(3):  # a character has four bytes at most
            at = F.when(inside(at), at + way).otherwise(at)
        return at

    return F.transform(ranges, lambda r: F.struct(moved(r["begin"], -1).alias("begin"), moved(r["end"], 1).alias("end")))


def remove_repeats(docs: DataFrame, *more: str, length: int = LENGTH, split_characters: bool = True) -> DataFrame:
    """Cut every byte that belongs to a string of ``length`` bytes found elsewhere, in this or another document.

    Null counts as an empty text; matches never cross documents, and are
    judged on the input.  Repeated rows repeat each other.  Returns one row
    per input row: ``doc_id``, the columns named in ``more``, ``n_bytes``,
    ``repeats`` (the byte ranges removed) and ``kept`` (the bytes left).  These
    may begin or end inside a character, unless ``split_characters`` is false:
    then characters at the edge of a range are removed with it.
    """
    found = repeated_spans(docs, length).select(F.col("doc_id").alias("r_doc_id"), F.col("mark").alias("r_mark"), "repeats")
    # Only texts with repeats are shuffled to meet their ranges.
    marks, rows = filter_side(written(found.select(F.col("r_mark").alias("mark")).distinct(), "marks")), _marked(docs, *more)
    met = rows.join(marks, "mark", "left_semi").join(
        found, F.equal_null("doc_id", "r_doc_id") & (F.col("mark") == F.col("r_mark")), "left")
    rows = met.unionByName(rows.join(marks, "mark", "left_anti"), allowMissingColumns=True)
    raw = F.col("text").cast("binary")
    if not split_characters:
        rows = rows.withColumn("repeats", whole_characters(F.col("repeats"), raw))
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0).cast("bigint")), F.col("repeats.end")).alias("a"),
                        F.concat(F.col("repeats.begin"), F.array(F.octet_length("text").cast("bigint"))).alias("b"))
    left = F.aggregate(gaps, F.lit(b""), lambda kept, g: F.concat(
        kept, F.substring(raw, (g["a"] + 1).cast("int"), (g["b"] - g["a"]).cast("int"))))
    return rows.select("doc_id", *more, F.octet_length("text").cast("bigint").alias("n_bytes"),
                       F.coalesce("repeats", F.array().cast(found.schema["repeats"].dataType)).alias("repeats"),
                       F.when(F.col("repeats").isNull(), raw).otherwise(left).alias("kept"))


def digests(removed: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of what ``remove_repeats`` returns."""
    return removed.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("repeats").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
