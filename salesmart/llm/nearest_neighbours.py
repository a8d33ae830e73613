"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors gives a graph of nearest neighbours, which is cut
into parts of nearly equal size that separate few neighbours.  A softmax
classifier learns the parts and then places every vector of the table in its most
probable one.  A query goes to its several most probable parts, as many as reached
the wanted recall on the sample, and scores all vectors there exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columnar import releasing
from salesmart.llm.shared import stored

# The graph and the classifier are fitted to at most this many vectors.
SAMPLE_ROWS = 10_000
PART_ROWS = 2_000
MOST_PARTS = 256
GRAPH_NEIGHBOURS = 10
WANTED_RECALL = 0.95
BLOCK_ROWS = 20_000
QUERY_ROWS = 512
FOUND = pa.struct([("distance", pa.float64()), ("id", pa.int64())])


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """Row numbers of each vector's ``count`` largest inner products with others."""
    found = []
    for start in range(0, len(vectors), QUERY_ROWS):
        scores = vectors[start : start + QUERY_ROWS] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count].copy())
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, passes: int = 8, seed: int = 0) -> np.ndarray:
    """Cut a neighbour graph: each vertex moves to the part with most neighbours and some room."""
    size, count = len(graph), graph.shape[1]
    near = [[] for _ in range(size)]
    for a, b in zip(np.repeat(np.arange(size), count).tolist(), graph.ravel().tolist(), strict=True):
        near[a].append(b)
        near[b].append(a)
    part, room = np.full(size, -1), np.zeros(parts)
    most = 1.1 * size / parts
    order = np.random.default_rng(seed).permutation(size)
    for _ in range(passes):
        for v in order:
            if part[v] >= 0:
                room[part[v]] -= 1
            votes = np.bincount(part[near[v]] + 1, minlength=parts + 1)[1:]
            part[v] = np.argmax((votes + 1e-3) * (1 - room / most))
            room[part[v]] += 1
    return part


def fit_router(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Softmax weights (with an intercept) that tell the part of a vector, by Adam on all rows."""
    x = np.column_stack([vectors, np.ones(len(vectors))])
    wanted = np.eye(parts)[part]
    weights = np.zeros((x.shape[1], parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = x @ weights
        p = np.exp(odds - odds.max(axis=1, keepdims=True))
        slope = x.T @ (p / p.sum(axis=1, keepdims=True) - wanted) / len(x) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def _routes(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Parts from the most to the least probable, per vector."""
    return np.argsort(-(vectors @ weights[:-1] + weights[-1]), axis=1, kind="stable")


def _probes(vectors: np.ndarray, weights: np.ndarray, neighbours: int) -> int:
    """How many parts must be searched for the wanted recall within the sample."""
    routes = _routes(vectors, weights)
    home, some = routes[:, 0], np.arange(0, len(vectors), max(1, len(vectors) // 1_000))
    true = neighbour_graph(vectors, neighbours)[some]
    place = np.argsort(routes[some], axis=1)  # at which turn each part is searched
    turns = np.take_along_axis(place, home[true], axis=1)
    recall = [(turns < n).mean() for n in range(1, weights.shape[1] + 1)]
    return int(np.argmax(np.array(recall) >= WANTED_RECALL)) + 1


def _best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int) -> list[list[dict]]:
    """Each query's best vectors but itself, best first, ties to smaller ids.

    A matrix product finds who may be among them; their scores are then summed one
    way for all, so that equal vectors score alike.
    """
    found = []
    for start in range(0, len(queries), QUERY_ROWS):
        scores = queries[start : start + QUERY_ROWS] @ vectors.T
        scores[query_ids[start : start + QUERY_ROWS, None] == ids] = -np.inf
        for q, row in enumerate(scores, start):
            limit = np.partition(row, -count)[-count] if count < len(row) else -np.inf
            near = np.flatnonzero((row >= limit - 1e-9 * max(1.0, abs(limit))) & (row > -np.inf)) if limit > -np.inf else np.flatnonzero(row > -np.inf)
            exact = (vectors[near] * queries[q]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:count]
            found.append([{"distance": -exact[i], "id": ids[near[i]]} for i in order])
    return found


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each query's nearest other vectors by inner product: ``query_id``, ``rank``, key, ``score``.

    ``is_query`` tells which rows are queries.  Rows take no part whose key or
    vector is null, or whose vector is zero, holds null or non-finite numbers, or
    differs in length from most.  A table of few vectors is one part, and then the
    result is exact.
    """
    numbers = F.col(vector).cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    used = vectors.select(F.col(key).cast("long").alias("id"), numbers.alias("vector"), is_query.alias("is_query"))
    used = stored(
        used.where(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)), "vectors"
    )
    usual = used.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    used = used.where(F.size("vector") == (usual["length"] if usual else 0))
    total = usual["count"] if usual else 0
    parts = max(1, min(MOST_PARTS, total // PART_ROWS))
    weights, probes = np.zeros(((usual["length"] if usual else 0) + 1, 1)), 1
    if parts > 1:
        rows = used.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()
        sample = np.array(rows["vector"].tolist())
        part = balanced_parts(neighbour_graph(sample, GRAPH_NEIGHBOURS), parts)
        weights = fit_router(sample, part, parts)
        probes = _probes(sample, weights, neighbours)

    @releasing
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            routes = _routes(flat.reshape(batch.num_rows, -1), weights)[:, :probes].astype(np.int32)
            lists = pa.array(list(routes), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "is_query", "routes"])

    placed = stored(used.mapInArrow(place, "id long, vector array<double>, is_query boolean, routes array<int>"), "placed")
    members = placed.select("id", "vector", F.col("routes")[0].alias("part"))
    sizes = {r["part"]: r["count"] for r in members.groupBy("part").count().collect()}
    blocks = F.create_map(*[F.lit(x) for p, n in sizes.items() for x in (p, -(-n // BLOCK_ROWS))]) if sizes else None
    if blocks is None:
        return used.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks[F.col("part")]).cast("int"))
    queries = placed.where("is_query").select("id", "vector", F.explode("routes").alias("part"))
    queries = queries.where(F.col("part").isin(list(sizes)))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), blocks[F.col("part")] - 1)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, query_ids = [], right.column("id").to_numpy()
        if left.num_rows and right.num_rows:
            own, asked = (np.array(t.column("vector").combine_chunks().flatten()).reshape(t.num_rows, -1) for t in (left, right))
            rows = _best(left.column("id").to_numpy(), own, query_ids, asked, neighbours)
        return pa.table([pa.array(query_ids[: len(rows)]), pa.array(rows, pa.list_(FOUND))], ["query_id", "found"])

    found = members.groupBy("part", "block").cogroup(queries.groupBy("part", "block"))
    best = found.applyInArrow(search, "query_id long, found array<struct<distance: double, id: long>>")
    # Each part gives a query a short list, and there are few parts to a query.
    every = best.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    ranked = every.select("query_id", F.posexplode(F.slice("found", 1, neighbours)).alias("place", "near"))
    return ranked.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("near.id").alias(key),
        (-F.col("near.distance")).alias("score"),
    )
