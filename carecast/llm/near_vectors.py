"""Near-duplicate vectors by the reference points they have in common.

A vector is described by its nearest reference points in order of distance. Similar vectors
see nearly the same points, so each label's vectors are put into inverted lists, one for each
reference point. Two vectors of a list are candidates if their descriptions share enough
points, and candidates are verified by their cosine. Every pair is judged once, in the list
of the first point that it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import cut
from carecast.llm.components import connected_components
from carecast.llm.topk import finite, matrix

NEAREST = 10  # reference points that describe a vector
SHARED = 2  # of them, how many a candidate pair has in common
POINTS = 4  # reference points for each root of the number of vectors: lists then grow with the root
BLOCK = 1024  # vectors of a list that are compared with as many others at once
NO_POINT = -1  # the list of vectors for whose length there is no reference point


def unit(v: np.ndarray) -> np.ndarray:
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def reference_points(vectors: DataFrame, similarity: float) -> dict[int, np.ndarray]:
    """For each length of vector, unit vectors of a sample in which no two are near duplicates.

    Copies would crowd each other out of the descriptions, so that true duplicates seemed to
    share nothing. The sample takes the smallest id hashes and grows with the root of the rows.
    """
    wanted = ceil(POINTS * sqrt(vectors.count()))
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(wanted).select("v").collect()
    points: dict[int, list[np.ndarray]] = {}
    for row in sample:
        one = np.array(row.v, float)
        one, kept = one / np.linalg.norm(one), points.setdefault(len(one), [])
        if not kept or (np.stack(kept) @ one).max() < similarity:
            kept.append(one)
    return {length: np.stack(kept) for length, kept in points.items()}


def describe(vectors: DataFrame, points: dict[int, np.ndarray]) -> DataFrame:
    """``vectors`` (label, node, copies, v) with ``near``, their nearest reference points in order."""

    def nearest(v: np.ndarray) -> np.ndarray:
        if v.shape[1] not in points:
            return np.full((len(v), 1), NO_POINT)
        closeness = unit(v) @ points[v.shape[1]].T
        return np.argsort(-closeness, axis=1, kind="stable")[:, :NEAREST]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["v"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                near = pa.array(list(nearest(matrix(part["v"]).astype(float)).astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, near], [*part.schema.names, "near"])

    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in vectors.schema)
    return vectors.mapInArrow(add, f"{kept}, near array<int>")


def shared_points(one: np.ndarray, other: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many of ``points`` the descriptions of each pair have in common."""
    total = np.zeros((len(one), len(other)), np.uint8)

    def bits(near: np.ndarray) -> np.ndarray:
        place = np.searchsorted(points, near)
        rows, columns = np.nonzero(points[np.minimum(place, len(points) - 1)] == near)
        held = np.zeros((len(near), -(-len(points) // 64) * 64), bool)
        held[rows, place[rows, columns]] = True
        return np.packbits(held, axis=1).view(np.uint64)

    if len(points):
        for a, b in zip(bits(one).T, bits(other).T):
            total += np.bitwise_count(a[:, None] & b)
    return total


def candidates(one: np.ndarray, other: np.ndarray, point: int) -> np.ndarray:
    """Pairs in the list of ``point`` that share enough points, and none before this one."""
    both = np.intersect1d(one, other)
    first = shared_points(one, other, both[both < point]) == 0
    return first & (1 + shared_points(one, other, both[both > point]) >= min(SHARED, one.shape[1]))


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the smallest item that the links (a, b) reach."""
    root = np.arange(n)
    while True:
        low, following = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(following, a, low)
        np.minimum.at(following, b, low)
        following = following[following]
        if (following == root).all():
            return root
        root = following


def list_links(described: DataFrame, similarity: float) -> DataFrame:
    """(node, root, linked): in each block of a list, what a vector reaches and how many rows it links with.

    A list longer than ``BLOCK`` is dealt into blocks by hash, and each pair of blocks is
    compared on its own, so no task holds more than two blocks.
    """
    lists = ["label", "length", "point"]
    keyed = described.select("label", F.size("v").alias("length"), F.explode("near").alias("point"), "node", "copies", "v", "near")
    sizes = keyed.groupBy(*lists).count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocked = (
        keyed.join(sizes.select(*lists, blocks.alias("blocks")), lists)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("blocks", "other", "length")
    )

    def link(rows: pa.Table) -> pa.Table:
        point, low, high = (rows[c][0].as_py() for c in ("point", "low", "high"))
        own, node, copies = (rows[c].to_numpy() for c in ("own", "node", "copies"))
        v = unit(matrix(rows["v"].combine_chunks()).astype(float))
        near = matrix(rows["near"].combine_chunks())
        one, other = np.flatnonzero(own == low), np.flatnonzero(own == high)
        maybe = candidates(near[one], near[other], point) if len(one) and len(other) else np.zeros((len(one), len(other)), bool)
        if low == high:
            maybe &= ~np.eye(len(one), dtype=bool)
        one, other, maybe = one[maybe.any(axis=1)], other[maybe.any(axis=0)], maybe[maybe.any(axis=1)][:, maybe.any(axis=0)]
        a, b = np.nonzero(maybe & (v[one] @ v[other].T >= similarity))
        a, b = one[a], other[b]
        linked = np.bincount(a, copies[b], len(node))
        if low != high:
            linked += np.bincount(b, copies[a], len(node))
        found = np.flatnonzero(linked)
        reached = node[roots(len(node), a, b)[found]]
        return pa.table({"node": node[found], "root": reached, "linked": linked[found].astype(np.int64)})

    groups = blocked.groupBy("label", F.size("v"), "point", "low", "high")
    return groups.applyInArrow(link, "node long, root long, linked long")


def near_duplicate_vectors(embeddings: DataFrame, similarity: float = 0.93, vector: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    Vectors of one label link if their cosine, in double precision, is ``similarity`` or more.
    n_links counts the other rows linked directly; component_id is the smallest vec_id that
    links reach, and its row is kept. Rows with the same label and vector are compared as one
    and count as linked. Null and zero vectors, those with null or non-finite components, rows
    without a label or id, and vectors of different lengths link with nothing. Rows without
    links are their own component; a null vec_id has none and is kept. Different vectors that
    share a vec_id are one component.

    The search is approximate: at the default similarity it finds 99 in 100 links at the very
    limit among random vectors, and more of closer ones. No pair below it is ever linked.
    """
    v = F.col(vector)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(v) & F.exists(v, lambda x: x != 0)
    # Two hashes from different seeds stand for a vector, so that rows need not carry it along.
    same = ["label", "first_hash", "second_hash"]
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(usable, F.col("label")).alias("label"),
        F.xxhash64(v).alias("first_hash"),
        F.xxhash64(F.lit(1), v).alias("second_hash"),
        v.alias("v"),
    )
    distinct = rows.where("label IS NOT NULL").groupBy(*same)
    classes = cut(distinct.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("v").alias("v")))
    vectors = classes.select("label", "node", "copies", "v")
    links = cut(list_links(describe(vectors, reference_points(vectors, similarity)), similarity))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    known = classes.drop("v").join(linked, "node", "left").join(components, "node", "left")
    found = known.select(
        *same, (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
