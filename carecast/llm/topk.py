"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that makes all their lengths equal; for a query with zero
there, the nearest vector is then the one with the largest inner product, and distances
obey the triangle inequality. Each vector is keyed by its nearest pivot and its distance
from that pivot. Sorted by key, vectors form blocks: slices of the annuli around pivots.

A query first searches the block that holds its own key, which gives it a k-th best
score. It then expands to the other blocks in order of their lower bound on distance and
stops where that bound shows that no vector can reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecast.llm.common import cut

BLOCK = 4096  # vectors of one index block
QUERIES = 1024  # queries scored in one matrix product
SHARE = 65_536  # about the most queries that one task holds
INDEX = pa.schema(
    [("block", pa.int64()), ("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()), ("ids", pa.binary()), ("v", pa.binary())]
)
SLACK = 1e-6  # relative room for rounding in distance bounds


def finite(vector: Column) -> Column:
    """Whether an array has components and each is a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def integer_vectors(embeddings: DataFrame, vector: str = "embedding", factor: int = 256) -> DataFrame:
    """(vec_id, v): components as floor(factor * x) in double; others are left out.

    Left out are null vectors, vectors with null or non-finite components, and vectors of
    another length than most.
    """
    usable = embeddings.where(F.col("vec_id").isNotNull() & finite(F.col(vector)))
    usual = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size(vector) == (usual.n if usual else 0))
    return usable.select("vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double")).alias("v"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def level(v: np.ndarray, length2: float) -> np.ndarray:
    """Vectors with the component added that brings their squared length to ``length2``."""
    return np.c_[v, np.sqrt(np.maximum(0, length2 - (v * v).sum(1)))]


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(0, squares))


def build_index(vectors: DataFrame, length2: float, pivots: np.ndarray) -> DataFrame:
    """(block, pivot, near, far, ids, v): blocks of vectors sorted by pivot and distance."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apart = distances(level(matrix(batch["v"]), length2), pivots)
                own = apart.argmin(axis=1)
                columns = [batch["vec_id"], batch["v"], pa.array(own, pa.int32()), pa.array(apart.min(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "v", "pivot", "distance"])

    keyed = vectors.mapInArrow(place, "vec_id long, v array<double>, pivot int, distance double")
    ranged = cut(keyed).repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")

    def slice_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            own, apart = (batch[c].to_numpy() for c in ("pivot", "distance"))
            edges = np.flatnonzero(np.r_[True, own[1:] != own[:-1], True]) if len(batch) else []
            cuts = [(i, min(i + BLOCK, b)) for a, b in zip(edges, edges[1:]) for i in range(a, b, BLOCK)]
            for i, j in cuts:
                part, n = batch.slice(i, j - i), n + 1
                row = {
                    "block": (task << 32) + n, "pivot": int(own[i]), "near": apart[i], "far": apart[j - 1],
                    "ids": part["vec_id"].to_numpy().tobytes(), "v": matrix(part["v"]).astype(np.float64).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], INDEX)

    return cut(ranged.mapInArrow(slice_up, "block long, pivot int, near double, far double, ids binary, v binary"))


def best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query row, id, score) of each row's k highest scores from its floor up, ties to small ids."""
    scores = np.where(ids[None, :] == own[:, None], -np.inf, scores)
    if scores.shape[1] > k:
        kth = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        floor = np.maximum(floor, kth)
    rows, columns = np.nonzero((scores >= floor[:, None]) & np.isfinite(scores))
    values = scores[rows, columns]
    order = np.lexsort((ids[columns], -values, rows))
    rows, columns, values = rows[order], columns[order], values[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    for i in np.flatnonzero(place < k):
        yield int(rows[i]), int(ids[columns[i]]), int(values[i])


def search(queries: DataFrame, vectors: DataFrame, k: int = 5, pivots: int = 64, seed_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best other vectors by inner product.

    Both inputs hold vec_id and v, an array of whole numbers in double, all of one length;
    scores are then exact below 2**53. Ties go to the smaller vec_id, a query is no match
    for itself, and a query with fewer than k others gets all of them. A vec_id that stands
    in several query rows is asked once, with the smallest of its vectors. Pivots are chosen
    from the ``seed_rows`` vectors with the smallest id hash; every vector is indexed.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(seed_rows).select("v").collect()
    out = "query_id long, rank int, vec_id long, score long"
    if not sample:
        return spark.createDataFrame([], out)
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    length2 = float(vectors.agg(F.max(squares)).first()[0])
    seeds = level(np.array([r.v for r in sample]), length2)
    chosen = seeds[np.random.default_rng(11).permutation(len(seeds))[:pivots]]

    queries = cut(queries.groupBy("vec_id").agg(F.min("v").alias("v")))
    index = build_index(vectors, length2, chosen)
    layout = index.select("block", "pivot", "near", "far").toPandas().sort_values(["pivot", "near", "block"])
    blocks, own, near, far = (layout[c].to_numpy() for c in ("block", "pivot", "near", "far"))

    def bounds(q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances from pivots, and each block's lower bound on distance from each query."""
        apart = distances(np.c_[q, np.zeros(len(q))], chosen)
        to_pivot = apart[:, own]
        return apart, np.maximum(0, np.maximum(near - to_pivot, to_pivot - far))

    def to_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                q = matrix(batch["v"])
                apart, bound = bounds(q)
                home = (bound + 1e-9 * apart[:, own]).argmin(axis=1)
                floor = pa.array(np.full(len(q), -np.inf))
                yield pa.RecordBatch.from_arrays([pa.array(blocks[home]), batch["vec_id"], batch["v"], floor], ["block", "vec_id", "v", "floor"])

    def to_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), QUERIES):
                part = batch.slice(i, QUERIES)
                q, floor = matrix(part["v"]), part["floor"].to_numpy()
                reach = np.sqrt(np.maximum(0, (q * q).sum(1) + length2 - 2 * floor)) * (1 + SLACK) + SLACK
                visit = (bounds(q)[1] <= reach[:, None]) & (blocks != part["home"].to_numpy()[:, None])
                for b in np.flatnonzero(visit.any(axis=0)):
                    rows = part.take(pa.array(np.flatnonzero(visit[:, b])))
                    columns = [pa.array(np.full(len(rows), blocks[b])), rows["vec_id"], rows["v"], rows["floor"]]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "vec_id", "v", "floor"])

    def score(key: tuple, wanted: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        for block in held.to_pylist():
            ids = np.frombuffer(block["ids"], np.int64)
            v = np.frombuffer(block["v"], np.float64).reshape(len(ids), -1)
            for batch in wanted.to_batches(QUERIES):
                asked = batch["vec_id"].to_numpy()
                hits = best(matrix(batch["v"]) @ v.T, ids, asked, batch["floor"].to_numpy(), k)
                found += [(int(asked[row]), key[0].as_py(), i, s) for row, i, s in hits]
        columns = list(zip(*found)) or [()] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "block", "vec_id", "score"), columns)})

    visits = "block long, vec_id long, v array<double>, floor double"
    hits = "query_id long, block long, vec_id long, score long"
    shares = 1 + queries.count() // SHARE
    stored = index.select("block", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "ids", "v")

    def visit(plan: DataFrame) -> DataFrame:
        dealt = plan.withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int"))
        return dealt.groupBy("block", "share").cogroup(stored.groupBy("block", "share")).applyInArrow(score, hits)

    first = cut(visit(queries.mapInArrow(to_home, visits)))
    kth = first.groupBy("query_id", "block").agg(F.min("score").alias("floor"), F.count("*").alias("n"))
    known = kth.select(F.col("query_id").alias("vec_id"), F.col("block").alias("home"), F.when(F.col("n") >= k, F.col("floor")).cast("double").alias("floor"))
    asked = queries.join(known, "vec_id", "left").fillna({"home": -1, "floor": float("-inf")})
    rest = visit(asked.mapInArrow(to_others, visits))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
