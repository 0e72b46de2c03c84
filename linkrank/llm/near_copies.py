"""Near-duplicate documents by compressed minimum hashes.

A document is the set of its distinct five-word shingles.  The set is split
into 256 buckets by hash; each bucket keeps its smallest hash as a leading
zero count and ten mantissa bits.  Bands of five registers propose pairs, the
registers give a Jaccard estimate corrected for chance agreement, and pairs
that may qualify are confirmed on the full sets.

Equal sets are merged first.  A band key with few documents proposes all their
pairs; one with many proposes links to its smallest document only.  Where such a
key still holds several groups, the strays outside the largest one are compared
with everything in the key.  If they are too many for that, the key's documents
go through another round with wider and more bands, which tell them apart, until
nothing is left.  So no large key is expanded into all of its pairs and none is
cut short.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import components
from linkrank.llm.frames import by_batch, filter_side, texts, written

WORDS = 5
REGISTERS = 256
MANTISSA = 10
#: Registers a band in the first round; later rounds take four more each.
BAND, WIDER = 5, 4
#: Chance that a pair at the threshold shares no band, at most.
MISSED = 1.5e-6
#: Keys with at most this many documents propose all pairs, in the first round and later.
FEW, FEW_LATER = 8, 64
#: Strays of a key that are compared with all its documents, at most, and documents of a key that a task takes at once.
STRAYS, PART = 256, 1_000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are runs of non-white-space after lower-casing A-Z.  Fewer than five
    words form one shingle; no words, none.
    """
    import xxhash

    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(WORDS, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        out = _mixed(out * MIX + h[k:len(h) - n + 1 + k])
    return np.unique(out)


@functools.cache
def _probes() -> np.ndarray:
    """For each bucket, the order in which it looks for a filled one to borrow from."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The compressed minimum of every bucket; empty buckets borrow a filled one's."""
    edges = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)
    first = np.searchsorted(hashes, edges)
    filled = np.diff(first, append=len(hashes)) > 0
    least = (hashes[np.minimum(first, len(hashes) - 1)] << np.uint64(8)) >> np.uint64(16)  # 48 bits
    _, exponent = np.frexp(least.astype(np.float64))
    zeros = (48 - exponent).astype(np.int64)
    mantissa = ((least << (zeros + 16).astype(np.uint64)) >> np.uint64(63 - MANTISSA)) & np.uint64((1 << MANTISSA) - 1)
    out = ((zeros << MANTISSA) | mantissa.astype(np.int64)).astype(np.uint16)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        probes = _probes()[empty]
        out[empty] = out[probes[np.arange(len(empty)), filled[probes].argmax(axis=1)]]
    return out


@functools.cache
def _bands(width: int, least: float) -> np.ndarray:
    """Registers of every band: as many bands as the threshold needs, disjoint while they last."""
    n = math.ceil(math.log(MISSED) / math.log(1 - least ** width)) if least < 1 else 1
    rng = np.random.default_rng(width)
    deals = [rng.permutation(REGISTERS)[:REGISTERS // width * width].reshape(-1, width)
             for _ in range(-(-n // (REGISTERS // width)))]
    return np.concatenate(deals)[:n]


def band_keys(rows: np.ndarray, width: int, least: float) -> np.ndarray:
    """One key for every row and band of ``width`` registers."""
    bands = _bands(width, least)
    key = np.tile(np.arange(len(bands), dtype=np.uint64) * MIX, (len(rows), 1))
    for k in range(width):
        key = _mixed(key * MIX + rows[:, bands[:, k]].astype(np.uint64) + np.uint64(1))
    return key.view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of register rows, corrected for chance agreement.

    Two unrelated minima agree in their zero count about one time in three,
    and then in the mantissa one time in ``2**MANTISSA``.
    """
    chance = 1 / 3 / (1 << MANTISSA)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _longs(lists: np.ndarray) -> pa.Array:
    offsets = np.arange(0, lists.size + 1, lists.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, lists.ravel())


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``registers``."""
    def make():
        import xxhash

        def step(batch):
            sets = [shingles(t) for t in batch["text"].to_pylist()]
            return {"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                    "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "registers": [registers(s).tobytes() if len(s) else None for s in sets]}
        return step
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_batch(texts(docs), make, f"doc_id {kind}, n_shingles bigint, set_key binary, registers binary")


def _keyed(rows: DataFrame, width: int, least: float) -> DataFrame:
    """``key, id`` for every band of every row."""
    def make():
        return lambda batch: {"id": batch["id"], "keys": _longs(band_keys(_rows(batch["registers"]), width, least))}
    kind = rows.schema["id"].dataType.simpleString()
    return by_batch(rows.select("id", "registers"), make, f"id {kind}, keys array<bigint>").select(
        F.explode("keys").alias("key"), "id")


def _all_pairs(members: DataFrame, most: int) -> DataFrame:
    """``a, b`` with ``a < b`` for all documents of keys that have at most ``most``."""
    return (members.groupBy("key").agg(F.array_sort(F.collect_set("id")).alias("ids")).select("ids").distinct()
            .select("ids", F.posexplode("ids").alias("at", "a"))
            .select("a", F.explode(F.slice("ids", F.col("at") + 2, most)).alias("b")).distinct())


def _sized(members: DataFrame) -> DataFrame:
    """``key, id`` rows with the key's smallest document and number of documents, if over one."""
    sizes = written(members.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("m")).where("m > 1"),
                    "key-sizes")
    return written(members.join(sizes, "key"), "members")


def _margin(least: float) -> float:
    """Five standard errors of an estimate below the threshold."""
    return least - 5 * (least * (1 - least) / REGISTERS) ** 0.5


def _likely(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs whose estimate is at most five standard errors below the threshold."""
    margin = _margin(least)

    def make():
        def step(batch):
            near = estimate(_rows(batch["ra"]), _rows(batch["rb"])) >= margin if batch.num_rows else []
            return {"a": batch["a"].filter(pa.array(near, pa.bool_())), "b": batch["b"].filter(pa.array(near, pa.bool_()))}
        return step
    kind = pairs.schema["a"].dataType.simpleString()
    one = sets.select(F.col("id").alias("a"), F.col("registers").alias("ra"), F.col("n").alias("na"))
    two = sets.select(F.col("id").alias("b"), F.col("registers").alias("rb"), F.col("n").alias("nb"))
    sized = pairs.join(one, "a").join(two, "b").where(
        F.least("na", "nb") * 100 >= F.greatest("na", "nb") * (100 * least))
    return by_batch(sized.select("a", "b", "ra", "rb"), make, f"a {kind}, b {kind}")


def _sets(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """``id, set`` with the full shingle set of every needed ``doc_id``."""
    def hashed():
        return lambda batch: {"id": batch["doc_id"], "set": [shingles(t).tobytes() for t in batch["text"].to_pylist()]}
    kind = needed.schema["doc_id"].dataType.simpleString()
    needed = filter_side(written(needed, "needed"))
    return written(by_batch(texts(docs).join(needed, "doc_id", "left_semi"), hashed, f"id {kind}, set binary")
                   .dropDuplicates(["id"]), "sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""
    def compared():
        def step(batch):
            keep = []
            for a, b in zip(batch["sa"], batch["sb"]):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            keep = pa.array(keep, pa.bool_())
            return {"a": batch["a"].filter(keep), "b": batch["b"].filter(keep)}
        return step

    kind = pairs.schema["a"].dataType.simpleString()
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("sa")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("set").alias("sb")), "b"))
    return by_batch(joined.select("a", "b", "sa", "sb"), compared, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Documents are linked when ``100 * |intersection| >= percent * |union|``.
    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable) and ``kept``
    (``doc_id = component_id``).  Null texts and texts without words have no
    shingles and are linked with nothing; rows with a null id stay alone.
    """
    rows = written(sketches(docs), "sketches")
    classes = written(rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "registers")).alias("r")).select(
        "set_key", F.col("r.doc_id").alias("id"), F.col("r.n_shingles").alias("n"), "r.registers"), "classes")
    least, width, few, rest, labels = percent / 100, BAND, FEW, classes, None
    while True:
        members = _sized(written(_keyed(rest, width, least), "keys"))
        many = members.where(F.col("m") > few)
        pairs = _all_pairs(members.where(F.col("m") <= few), few).union(
            many.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b"))).distinct()
        if labels is not None:
            pairs = _apart(pairs, labels)
        labels = _joined(_confirmed(written(_likely(pairs, classes, least), "likely"), docs, percent), labels)
        unfinished = _unfinished(many, labels)
        if unfinished.isEmpty():
            break
        labels = _joined(_stray_links(unfinished.where(F.col("strays") <= STRAYS), classes, docs, percent), labels)
        left = written(unfinished.where(F.col("strays") > STRAYS).select("id").distinct(), "left")
        if left.isEmpty():
            break
        rest, width, few = classes.join(left, "id", "left_semi"), width + WIDER, FEW_LATER
    best = written(classes.join(labels, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component")), "components")
    return rows.select("doc_id", "n_shingles", "set_key").join(best, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs not yet known to be connected."""
    one = labels.select(F.col("id").alias("a"), F.col("component").alias("ca"))
    two = labels.select(F.col("id").alias("b"), F.col("component").alias("cb"))
    return pairs.join(one, "a", "left").join(two, "b", "left").where(
        F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b")


def _joined(links: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The components after new links; earlier ones are stars already, so only new links cost steps."""
    links = written(links, "links")
    return written(components(links if labels is None else links.union(labels)), "labels")


def _unfinished(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of keys that, the compared document aside, still hold several components.

    ``main`` is the key's largest component, ``strays`` the number of documents
    outside it and ``parts`` the number of tasks' shares in the key.
    """
    named = written(members.where("id != hub").join(labels, "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")), "named")
    sizes = named.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.sum("n").alias("m"), F.max(F.struct("n", "component")).alias("top"))
    open_keys = written(sizes.where("m > top.n").select(
        "key", F.col("top.component").alias("main"), (F.col("m") - F.col("top.n")).alias("strays"),
        F.ceil(F.col("m") / PART).alias("parts")), "open-keys")
    return written(named.join(open_keys, "key"), "unfinished")


def _stray_links(rows: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between the strays of a key and its other components, one for each that is similar.

    Every part of a key's documents meets all of the key's strays, so each two
    documents of different components are compared: first by their registers,
    which are short, and then by the full sets of those that may be similar.
    """
    margin = _margin(percent / 100)

    def candidates(rows: pa.Table, size: np.ndarray):
        """Each stray with the documents of other components that may be similar to it."""
        stray, sketch = rows["stray"].to_numpy(), _rows(rows["registers"])
        component = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        for i in np.flatnonzero(stray):
            near = np.flatnonzero(~stray & (component != component[i]) & (
                100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])))
            near = near[estimate(sketch[near], sketch[i]) >= margin]
            if len(near):
                yield i, near, component

    def likely(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        found = np.zeros(rows.num_rows, bool)
        for i, near, _ in candidates(rows, rows["n"].to_numpy()):
            found[i] = found[near] = True
        return rows.filter(pa.array(found)).drop_columns("n")

    def compared(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["set"]]
        size = np.array([len(s) for s in sets])
        a, b = [], []
        for i, near, component in candidates(rows, size):
            others = np.concatenate([sets[k] for k in near])
            at = np.minimum(np.searchsorted(sets[i], others), size[i] - 1)
            common = np.add.reduceat(sets[i][at] == others, np.cumsum(size[near]) - size[near], dtype=np.int64)
            near = near[100 * common >= percent * (size[i] + size[near] - common)]
            near = near[np.unique(component[near], return_index=True)[1]]
            a += [i] * len(near)
            b += near.tolist()
        ids = rows["id"]
        return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})

    kind = rows.schema["id"].dataType.simpleString()
    strays = rows.where("component != main").select(
        "key", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "id", "component",
        F.lit(True).alias("stray"))
    met = rows.select("key", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "component",
                      F.lit(False).alias("stray")).union(strays)
    near = written(met.join(classes.select("id", "n", "registers"), "id")
                   .select("key", "part", "id", "component", "stray", "registers", "n").groupBy("key", "part")
                   .applyInArrow(likely, f"key bigint, part bigint, id {kind}, component {kind}, stray boolean, "
                                         "registers binary"), "near-strays")
    sets = _sets(docs, near.select(F.col("id").alias("doc_id")).distinct())
    return near.join(sets, "id").groupBy("key", "part").applyInArrow(compared, f"a {kind}, b {kind}").distinct()
