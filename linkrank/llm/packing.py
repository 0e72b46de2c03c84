"""Best-fit packing of documents into fixed-length training sequences.

A sequence may hold one document of a source and one of a duplicate cluster,
so that it neither repeats a text nor leans on one source.  Documents are
dealt at random into blocks; each block is packed by itself, largest first.
Open bins are ordered by the space they have left and carry bitmaps of their
sources and clusters; the search starts at the tightest bin that is large
enough and moves up until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents a block holds on average; enough for tight bins, small for a task.
BLOCK = 4_000


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """Bin number of every item; items must be given largest first.

    ``sources`` and ``clusters`` are bit numbers; -1 conflicts with nothing.
    """
    bins: list[tuple[int, int]] = []  # (space left, bin), ascending
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        s, c = (1 << source if source >= 0 else 0), (1 << cluster if cluster >= 0 else 0)
        at = bisect_left(bins, (size, -1))
        while at < len(bins) and (source_bits[bins[at][1]] & s or cluster_bits[bins[at][1]] & c):
            at += 1
        if at < len(bins):
            left, found = bins.pop(at)
        else:
            left, found = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        source_bits[found] |= s
        cluster_bits[found] |= c
        if left > size:
            insort(bins, (left - size, found))
        placed.append(found)
    return placed


def pack(items: DataFrame, capacity: int, n_items: int | None = None) -> DataFrame:
    """Pack ``doc_id, size, source, cluster`` rows into bins of ``capacity``.

    A document longer than a bin fills whole bins of its own first; only its
    remainder is packed with others.  Null sources and clusters conflict with
    nothing; null or zero sizes take no space but are assigned to a bin.
    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (offset in the document), ``size``, ``block``, ``bin`` (within the block).
    """
    n_items = items.count() if n_items is None else n_items
    blocks = max(1, -(-n_items // BLOCK))
    size = F.coalesce(F.greatest("size", F.lit(0)), F.lit(0)).cast("bigint")
    full = F.floor(F.greatest(size - 1, F.lit(0)) / capacity)
    rows = items.select("doc_id", size.alias("size"), "source", "cluster", full.cast("bigint").alias("full"),
                        F.pmod(F.xxhash64("doc_id", "size", F.monotonically_increasing_id()), F.lit(blocks)).alias("block"))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(rest=rows["size"] - rows["full"] * capacity).sort_values(
            ["rest", "doc_id"], ascending=[False, True], kind="stable")
        repeated = rows["cluster"].where(rows["cluster"].duplicated(keep=False))
        rows["bin"] = best_fit(rows["rest"].tolist(), pd.factorize(rows["source"])[0].tolist(),
                               pd.factorize(repeated)[0].tolist(), capacity)
        first = rows["bin"].max() + 1
        whole = rows.loc[rows.index.repeat(rows["full"])]
        whole = whole.assign(piece=whole.groupby(level=0).cumcount(), bin=range(first, first + len(whole)), rest=capacity)
        out = pd.concat([rows.assign(piece=rows["full"]), whole])
        return pd.DataFrame({"doc_id": out["doc_id"], "piece": out["piece"], "start": out["piece"] * capacity,
                             "size": out["rest"], "block": out["block"], "bin": out["bin"]})

    kind = items.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("block").applyInPandas(
        packed, f"doc_id {kind}, piece bigint, start bigint, size bigint, block bigint, bin bigint")
