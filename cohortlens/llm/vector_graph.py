"""Approximate nearest neighbours by cosine, on robust-pruned directed graphs.

Distinct vectors are dealt over shards of bounded size, each with a graph of its
own.  To link a vector, a greedy search from the middle of the shard proposes
neighbours; of these the nearest is kept and all those dropped that lie closer
to it than to the vector, by a relaxed margin, and so on.  That keeps a few
edges in every direction, so that later searches can stride and then settle.
Vectors too close for single precision to tell apart share one node.

A query walks every shard's graph with a beam and is scored exactly on all
vectors of the nodes it ends at.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SHARD_VECTORS = 20_000
QUERY_BLOCK = 8_192  # queries that meet a shard in one task
DEGREE = 32
BUILD_BEAM, SEARCH_BEAM = 64, 160
MARGIN = 1.2  # how much closer to a kept neighbour a dropped one must be
ENTRIES = 32  # vectors a search starts from
STRIDE = 4  # vectors whose edges a search follows at a time
TOGETHER = 1024  # searches made side by side
SAME = 1e-6  # distance up to which vectors share a node: a few rounding errors of single precision
# How much nearer than its node's first vector another one can be to a query, for two nodes.
SLACK = 2 * math.sqrt(2 * SAME) + SAME


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    """A list column whose lists have one length, as a matrix."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # The largest component first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances (1 - cosine) of the ``beam`` best points found for each target, nearest first.

    Missing edges and places are -1 with an infinite distance.
    """
    count = len(targets)
    found = np.full((count, beam), -1)
    distance = np.full((count, beam), np.inf, np.float32)
    open_ = np.zeros((count, beam), bool)
    fresh = np.broadcast_to(starts[:beam], (count, len(starts[:beam])))
    active = np.arange(count)
    while len(active):
        far = 1 - np.einsum("qnd,qd->qn", points[fresh], targets[active])
        far[fresh < 0] = np.inf
        nodes = np.concatenate([found[active], fresh], axis=1)
        far = np.concatenate([distance[active], far], axis=1)
        unseen = np.concatenate([open_[active], fresh >= 0], axis=1)
        # The same node twice: a stable order keeps the one already in the beam.
        order = np.argsort(nodes, axis=1, kind="stable")
        ordered = np.take_along_axis(nodes, order, 1)
        again = np.zeros_like(order, dtype=bool)
        np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
        far[again] = np.inf
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        found[active] = np.take_along_axis(nodes, best, 1)
        distance[active] = near = np.take_along_axis(far, best, 1)
        unseen = np.take_along_axis(unseen, best, 1) & np.isfinite(near)
        going = unseen.any(axis=1)
        active, unseen = active[going], unseen[going]
        chosen = np.argsort(~unseen, axis=1, kind="stable")[:, :STRIDE]
        valid = np.take_along_axis(unseen, chosen, 1)
        np.put_along_axis(unseen, chosen, False, 1)
        open_[active] = unseen
        nodes = np.where(valid, np.take_along_axis(found[active], chosen, 1), -1)
        fresh = np.where(nodes[:, :, None] >= 0, edges[nodes], -1).reshape(len(active), nodes.shape[1] * DEGREE)
    found[~np.isfinite(distance)] = -1
    return found, distance


def share_nodes(points: np.ndarray) -> np.ndarray:
    """For each unit vector the position of the one whose node it shares, its own if it is the first."""
    first = np.full(len(points), -1)
    for at in range(0, len(points), TOGETHER):
        left = at + np.flatnonzero(first[at : at + TOGETHER] < 0)
        leading = []
        near = 1 - points[left] @ points[left].T <= SAME
        np.fill_diagonal(near, True)
        while len(left):
            leader = near.argmax(axis=1)
            leads = leader == np.arange(len(left))
            taken = leads[leader]
            first[left[taken]] = left[leader[taken]]
            leading.append(left[leads])
            left, near = left[~taken], near[~taken][:, ~taken]
        later = at + TOGETHER + np.flatnonzero(first[at + TOGETHER :] < 0)
        if leading and len(later):
            leaders = np.concatenate(leading)
            far = 1 - points[later] @ points[leaders].T
            nearest = far.argmin(axis=1)
            close = far[np.arange(len(later)), nearest] <= SAME
            first[later[close]] = leaders[nearest[close]]
    return first


def robust_prune(points: np.ndarray, owners: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours for each owner out of its row of candidate ``nodes`` (-1: none)."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    nodes[nodes == owners[:, None]] = -1
    candidates = points[nodes]
    far = 1 - np.einsum("qnd,qd->qn", candidates, points[owners])
    far[nodes < 0] = np.inf
    between = 1 - candidates @ candidates.transpose(0, 2, 1)
    kept = np.full((len(owners), DEGREE), -1)
    rows = np.arange(len(owners))
    for place in range(DEGREE):
        nearest = far.argmin(axis=1)
        left = np.isfinite(far[rows, nearest])
        if not left.any():
            break
        kept[left, place] = nodes[rows, nearest][left]
        far[MARGIN * between[rows, nearest] <= far] = np.inf
        far[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """The edges of each unit vector: a row of ``DEGREE`` positions, -1 where there are fewer.

    Vectors join in random order, in batches that grow with the graph.  The
    vectors chosen as neighbours get an edge back and are pruned again.
    """
    count = len(points)
    edges = np.full((count, DEGREE), -1)
    order = np.random.default_rng(3).permutation(count)
    done = 1
    while done < count:
        batch = order[done : done + min(TOGETHER, max(1, done))]
        found, _ = beam_search(points, edges, order[: min(ENTRIES, done)], points[batch], BUILD_BEAM)
        edges[batch] = robust_prune(points, batch, found)
        to, back = edges[batch].ravel(), np.repeat(batch, DEGREE)
        to, back = to[to >= 0], back[to >= 0]
        by_node = np.argsort(to, kind="stable")
        to, back = to[by_node], back[by_node]
        touched, first, new = np.unique(to, return_index=True, return_counts=True)
        # A row per touched vector: its edges and as many new ones as it has room for.
        width = min(int(new.max(initial=0)), 2 * DEGREE)
        slot = np.arange(len(to)) - np.repeat(first, new)
        offered = np.full((len(touched), width), -1)
        fits = slot < width
        offered[np.repeat(np.arange(len(touched)), new)[fits], slot[fits]] = back[fits]
        for at in range(0, len(touched), TOGETHER):
            part = slice(at, at + TOGETHER)
            both = np.concatenate([edges[touched[part]], offered[part]], axis=1)
            edges[touched[part]] = robust_prune(points, touched[part], both)
        done += len(batch)
    return edges


def entries(count: int) -> np.ndarray:
    """Where searches in a finished graph start: the vectors that joined first."""
    return np.random.default_rng(3).permutation(count)[:ENTRIES]


def _taking_part(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of rows with a finite vector other than zero, repeated rows once."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return vectors.where(usable & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(vector).alias("vector")).distinct()


def build_index(vectors: DataFrame, copies: int) -> DataFrame:
    """Every distinct vector with its shard, its ``node`` and the ``copies`` smallest ids that have it.

    ``vectors`` has ``id`` and ``vector``.  Vectors of different lengths lie in
    different shards.  The first vector of a node has its ``edges``, others none.
    """
    by_id = Window.partitionBy("vector").orderBy("id")
    few = vectors.withColumn("rank", F.row_number().over(by_id)).where(F.col("rank") <= copies)
    distinct = few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    shards = max(1, math.ceil(distinct.count() / SHARD_VECTORS))
    dealt = distinct.select(F.size("vector").alias("length"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")

    def link(table: pa.Table) -> pa.Table:
        points = _unit(_rows(table["vector"]))
        first = share_nodes(points)
        leads = first == np.arange(len(first))
        node = np.cumsum(leads) - 1
        edges = build_graph(points[leads])
        offsets = np.append(0, np.cumsum(leads) * DEGREE).astype(np.int32)
        rows = pa.ListArray.from_arrays(pa.array(offsets), pa.array(edges.astype(np.int32).ravel()))
        linked = table.append_column("node", pa.array(node[first].astype(np.int32)))
        return linked.append_column("edges", rows).cast(arrow)

    kind = vectors.schema["vector"].dataType.simpleString()
    schema = T._parse_datatype_string(
        f"length int, shard int, vector {kind}, ids array<long>, node int, edges array<int>"
    )
    arrow = to_arrow_schema(schema)
    return dealt.groupBy("length", "shard").applyInArrow(link, schema).checkpoint()


def nearest(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector: str = "embedding", count: int = 5) -> DataFrame:
    """The ``count`` nearest other rows found for each query: ``query_id``, ``rank``, the id and ``score``.

    Nearness is the cosine in double precision; ties go to the smaller id.
    Rows whose vector is null, zero or holds null or non-finite parts take no
    part, nor do rows without an id; repeated rows count once.  A query meets
    only vectors of its own length.  Other columns are ignored.
    """
    # One more copy than asked for, as a query doesn't find itself.
    index = build_index(_taking_part(vectors, id_column, vector).withColumn("id", F.col("id").cast("long")), count + 1)
    asked = _taking_part(queries, id_column, vector).withColumn("id", F.col("id").cast("long"))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    shards = index.select("length", "shard").distinct()
    asked = asked.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    # The stated queries meet every shard, block by block.
    asked = asked.join(shards, "length").toDF("length", "id", "vector", "block", "shard")
    replicated = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["length", "shard", "block"]

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        hits = {"query_id": [], "ids": [], "score": []}
        if len(shard) and len(asked):
            node, leads = shard["node"].to_numpy(), pc.list_value_length(shard["edges"]).to_numpy() > 0
            order = np.lexsort((~leads, node))
            # Where each node's vectors begin; the first of them stands for it in the graph.
            begin = np.searchsorted(node[order], np.arange(leads.sum() + 1))
            edges = _rows(shard["edges"].filter(pa.array(leads)))[np.argsort(node[leads])]
            exact = _rows(shard["vector"])[order].astype(np.float64)
            points, ids = _unit(exact[begin[:-1]]), shard["ids"].take(pa.array(order)).to_pylist()
            smallest = np.array([some[0] for some in ids])
            starts = entries(len(points))
            wanted, names = _rows(asked["vector"]).astype(np.float64), asked["id"].to_pylist()
            norms = np.sqrt((exact**2).sum(axis=1))
            for at in range(0, len(wanted), TOGETHER):
                part = wanted[at : at + TOGETHER]
                found, far = beam_search(points, edges, starts, _unit(part), SEARCH_BEAM)
                # Nodes further off can't hold one of the nearest, as each node has a vector or more.
                hopeful = (found >= 0) & (far <= far[:, [min(count, SEARCH_BEAM - 1)]] + SLACK)
                for i, target in enumerate(part):
                    nodes = found[i, hopeful[i]]
                    members = np.concatenate([np.arange(begin[n], begin[n + 1]) for n in nodes])
                    scores = np.einsum("nd,d->n", exact[members], target) / norms[members] / np.sqrt((target**2).sum())
                    # One more than asked for, as a query doesn't find itself.
                    for place in np.lexsort((smallest[members], -scores))[: count + 1].tolist():
                        hits["query_id"].append(names[at + i])
                        hits["ids"].append(ids[members[place]])
                        hits["score"].append(float(scores[place]))
        return pa.table(hits, pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

    found = asked.groupBy(key).cogroup(replicated.groupBy(key)).applyInArrow(lambda a, s: search(s, a), "query_id long, ids array<long>, score double")
    single = found.select("query_id", F.explode("ids").alias(id_column), "score").where(F.col(id_column) != F.col("query_id"))
    single = single.groupBy("query_id", id_column).agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    ranked = single.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", id_column, "score")
