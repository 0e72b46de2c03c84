"""Nearest vectors by inner product, with a pruned neighbour graph per shard.

Distinct vectors are dealt at random into shards of bounded size.  Each shard
builds a directed graph: a greedy search proposes neighbours for a new vector,
and a relaxed distance rule keeps those that lie in different directions.  A
second pass improves the links of the first ones, which had few to choose from.
Queries run a beam search in every shard; the found vectors are scored again
in double precision on the original numbers.

Many searches advance together, one array step at a time.  One more coordinate
makes all vectors of a shard equally long, so that the greatest inner product
is the least distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.frames import written

#: Vectors of a shard and queries of a block, at most about.
SHARD, BLOCK = 20_000, 20_000
DEGREE, RELAXED = 40, 1.2
BUILD_BEAM, SEARCH_BEAM = 80, 200
#: Nodes whose neighbours one search step reads.
OPENED = 4
TOGETHER = 512


def _search(points: np.ndarray, graph: np.ndarray, goals: np.ndarray, entry: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the ``beam`` nearest nodes met on the way to each goal; -1 where fewer."""
    n, rows = len(goals), np.arange(len(goals))[:, None]
    ids, far = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = True  # stands for "no neighbour"
    ids[:, 0], far[:, 0], done[:, 0] = entry, ((goals - points[entry]) ** 2).sum(axis=1), False
    seen[:, entry] = True
    live = np.arange(n)
    while len(live):
        at = rows[:len(live)]
        waiting = np.where(done[live], np.inf, far[live])
        chosen = np.argpartition(waiting, OPENED, axis=1)[:, :OPENED]
        open_ = np.isfinite(waiting[at, chosen])
        done[live[:, None], chosen] = True
        found = np.where(open_[:, :, None], graph[ids[live[:, None], chosen]], -1).reshape(len(live), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        new = ~seen[live[:, None], found]
        seen[live[:, None], found] = True
        gap = np.full(found.shape, np.inf, np.float32)
        r, c = np.nonzero(new)
        step = points[found[r, c]] - goals[live[r]]
        gap[r, c] = np.einsum("ij,ij->i", step, step)
        all_far = np.concatenate([far[live], gap], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[live] = all_far[at, order]
        ids[live] = np.concatenate([ids[live], np.where(new, found, -1)], axis=1)[at, order]
        done[live] = np.concatenate([done[live], ~new], axis=1)[at, order]
        live = live[~done[live].all(axis=1)]
    return ids, far


def _pruned(points: np.ndarray, own: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` of the candidates ``ids`` of each node in ``own``, near ones first.

    A candidate goes once a chosen neighbour is nearer to it, by the factor
    ``RELAXED``, than the node itself.
    """
    rows = np.arange(len(own))
    cand = points[ids]
    far = ((cand - points[own][:, None]) ** 2).sum(axis=2)
    far[(ids < 0) | (ids == own[:, None])] = np.inf
    norm = (cand ** 2).sum(axis=2)
    out = np.full((len(own), DEGREE), -1)
    left = far.copy()
    for k in range(DEGREE):
        best = left.argmin(axis=1)
        ok = np.isfinite(left[rows, best])
        if not ok.any():
            break
        out[ok, k] = ids[rows, best][ok]
        to = norm + norm[rows, best][:, None] - 2 * np.einsum("ijk,ik->ij", cand, cand[rows, best])
        left[(RELAXED ** 2 * to <= far)] = np.inf
        left[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbour lists (-1 where fewer) and the entry node of a shard's points."""
    n = len(points)
    graph = np.full((n + 1, DEGREE), -1)  # the last row is that of "no node"
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(11).permutation(n)
    order = np.concatenate([[entry], order[order != entry]])
    at = 1
    for again in (False, True):
        while at < n:
            part = order[at:at + (TOGETHER if again else max(1, min(TOGETHER, at // 2)))]
            at += len(part)
            ids, _ = _search(points, graph, points[part], entry, BUILD_BEAM)
            graph[part] = _pruned(points, part, np.concatenate([ids, graph[part]], axis=1) if again else ids)
            _link_back(points, graph, part)
        at = 0
    return _all_reached(points, graph, entry), entry


def _all_reached(points: np.ndarray, graph: np.ndarray, entry: int) -> np.ndarray:
    """The graph with one more link per node, used where needed so that paths lead from the entry to every node.

    Each node that is taken in brings an unused link of its own, so they never run out.
    """
    graph = np.column_stack([graph, np.full(len(graph), -1)])
    reached = np.zeros(len(graph), bool)
    reached[-1] = True  # stands for "no neighbour"

    def follow(new: np.ndarray) -> None:
        while len(new):
            reached[new] = True
            new = np.unique(graph[new])
            new = new[~reached[new]]

    follow(np.array([entry]))
    for node in np.flatnonzero(~reached):
        if not reached[node]:
            free = np.flatnonzero(reached[:-1] & (graph[:-1, -1] < 0))
            graph[free[((points[free] - points[node]) ** 2).sum(axis=1).argmin()], -1] = node
            follow(np.array([node]))
    return graph


def _link_back(points: np.ndarray, graph: np.ndarray, part: np.ndarray) -> None:
    """Let the neighbours of new nodes know them, pruning lists that overflow."""
    to, source = graph[part].ravel(), np.repeat(part, DEGREE)
    source, to = source[to >= 0], to[to >= 0]
    order = np.argsort(to, kind="stable")
    source, to = source[order], to[order]
    nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
    rank = np.arange(len(to)) - np.repeat(first, counts)
    room = min(int(counts.max(initial=0)), 2 * DEGREE)  # nodes that lose all links to them get one in the end
    added = np.full((len(nodes), room), -1)
    ok = rank < room
    added[np.repeat(np.arange(len(nodes)), counts)[ok], rank[ok]] = source[ok]
    for k in range(0, len(nodes), TOGETHER):
        own = nodes[k:k + TOGETHER]
        graph[own] = _pruned(points, own, np.concatenate([graph[own], added[k:k + TOGETHER]], axis=1))


def _level(vectors: np.ndarray) -> np.ndarray:
    """Add a coordinate that makes all vectors as long as the longest."""
    size = (vectors ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(size.max() - size, 0))]).astype(np.float32)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite numbers that are not zero, of the commonest length."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    rows = vectors.select("vec_id", x.alias("embedding")).where(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
        & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull())
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (size[0] if size else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the greatest inner product found for every query, itself excluded.

    Both tables hold ``vec_id, embedding``.  Equal vectors are one node of the
    graph that knows its ``k + 1`` smallest ids, which is all a result can
    show.  Vectors that are null, zero, of another length than most, or hold
    null or non-finite numbers take no part; a query without candidates has no
    rows.  Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.
    """
    vectors = written(_usable(vectors), "vectors")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = written(vectors.distinct().withColumn("r", F.row_number().over(same)).where(F.col("r") <= k + 1)
                    .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "nodes")
    goals = written(_usable(queries).distinct(), "queries")
    shards, blocks = (max(1, -(-df.count() // most)) for df, most in ((nodes, SHARD), (goals, BLOCK)))
    shard = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).alias("shard")

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        graph, entry = build_graph(_level(np.stack(rows["embedding"])))
        return rows.assign(position=np.arange(len(rows)), entry=entry, linked=list(graph[:-1].astype(np.int32)))

    index = written(nodes.select(shard, "ids", "embedding").groupBy("shard").applyInPandas(
        built, "shard bigint, ids array<bigint>, embedding array<double>, position int, entry int, linked array<int>"), "graphs")

    def searched(rows: pd.DataFrame, goals: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(goals):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("position")
        exact = np.stack(rows["embedding"])
        points, ids = _level(exact), rows["ids"].tolist()
        graph = np.stack(rows["linked"])
        graph = np.vstack([graph, np.full((1, graph.shape[1]), -1)])
        out = []
        for at in range(0, len(goals), TOGETHER):
            part = goals.iloc[at:at + TOGETHER]
            wanted = np.stack(part["embedding"])
            if len(rows) <= SEARCH_BEAM:
                found = np.tile(np.arange(len(rows)), (len(part), 1))
            else:
                level = np.column_stack([wanted, np.zeros(len(part))]).astype(np.float32)
                found, _ = _search(points, graph, level, int(rows["entry"].iloc[0]), SEARCH_BEAM)
            for own, goal, nodes in zip(part["vec_id"].tolist(), wanted, found):
                nodes = nodes[nodes >= 0]
                scores = exact[nodes] @ goal
                best = np.argsort(-scores, kind="stable")
                best = best[scores[best] >= scores[best[min(k, len(best) - 1)]]]  # ties at the end stay
                near = sorted((-scores[b], i) for b in best.tolist() for i in ids[nodes[b]] if i != own)[:k]
                out.extend((own, i, -s) for s, i in near)
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    spread = lambda df, name, n: df.withColumn(name, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))))
    found = spread(index, "block", blocks).groupBy("shard", "block").cogroup(
        spread(goals.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "shard", shards)
        .groupBy("shard", "block")).applyInPandas(searched, "query_id bigint, vec_id bigint, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
