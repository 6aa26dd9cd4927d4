"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word shingles' hashes
have it set, so similar texts differ in few bits. Documents whose fingerprints differ in
at most ``max_bits`` bits are linked, and linked documents form groups.

Candidates come from the pigeonhole principle: 64 bits are cut into two segments more
than ``max_bits``, so two linked fingerprints agree in at least two whole segments. A
pigeonring test then prunes candidates before the full comparison. With the segments in a
ring, linked fingerprints must have a start from which every run of 1, 2, 3, ... segments
differs in no more than its proportional share of ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import cut
from carecast.llm.components import connected_components

HASH_SEED = 42
CHUNK = 1 << 15  # hashes whose bits are counted at once
BLOCK = 4096  # fingerprints of one bucket that a task compares with as many others


def fingerprint(text: str | None, words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, words: int) -> Column:
    """Fingerprints as signed 64-bit integers of the same bits."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def segment_masks(max_bits: int) -> list[int]:
    """Masks of ``max_bits`` + 2 neighbouring segments that cover 64 bits."""
    ends = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    return [((1 << (b - a)) - 1) << a for a, b in zip(ends, ends[1:])]


def ring_test(differing: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether some start keeps every run of segments within its share of ``max_bits``."""
    masks = np.array(segment_masks(max_bits), np.uint64)
    n = len(masks)
    per_segment = np.bitwise_count(differing[:, None] & masks)
    alive = np.ones((len(differing), n), bool)
    total = np.zeros((len(differing), n), np.int16)
    for run in range(n):
        total += np.roll(per_segment, -run, axis=1)
        alive &= total * n <= (run + 1) * max_bits
    return alive.any(axis=1)


def linked(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    differing = others ^ one
    near = ring_test(differing, max_bits)
    near[near] = np.bitwise_count(differing[near]) <= max_bits
    return near


def spanning_links(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what all links of one bucket join, each fingerprint reached once.

    Grows a group from one fingerprint: each member is compared only with fingerprints
    that no group has reached yet, so a dense group costs little more than one pass.
    """
    found, rest = [], fingerprints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = linked(one, rest, max_bits)
            if near.any():
                queue += list(rest[near])
                found += [(int(one), int(x)) for x in rest[near]]
                rest = rest[~near]
    return found


def bucket_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links between distinct ``fingerprints`` (column fp) that keep groups whole.

    A bucket holds fingerprints that agree in two given segments. One with more than
    ``BLOCK`` is cut into blocks by hash, and every pair of blocks is compared on its own.
    """
    masks = segment_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [
        F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(a | b)).alias("bits"))
        for i, (a, b) in enumerate(combinations(signed, 2))
    ]
    keyed = fingerprints.select("fp", F.explode(F.array(*keys)).alias("key")).select("key.pair", "key.bits", "fp")
    sizes = keyed.groupBy("pair", "bits").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocked = (
        keyed.join(sizes.select("pair", "bits", blocks.alias("blocks")), ["pair", "bits"])
        .select("pair", "bits", "fp", own.alias("own"), other.alias("other"))
        .select("pair", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp")
    )
    group = ["pair", "bits", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in whole_groups(batches, len(group)):
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True])
            found: list[tuple[int, int]] = []
            for i, j in zip(starts, starts[1:]):
                found += spanning_links(values[i:j].view(np.uint64), max_bits)
            pairs = np.array(sorted(set(found)), np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return blocked.repartition(*group).sortWithinPartitions(*group).mapInArrow(link, "a long, b long").distinct()


def whole_groups(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, values) of sorted batches, cut so that no group of equal keys is split."""
    keys, values = np.zeros((0, width), np.int64), np.zeros(0, np.int64)
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
        keys, values = np.r_[keys, np.stack(columns[:width], axis=1)], np.r_[values, columns[width]]
        if len(keys):
            ends = np.flatnonzero((keys != keys[-1]).any(axis=1))
            whole = ends[-1] + 1 if len(ends) else 0
            if whole:
                yield keys[:whole], values[:whole]
                keys, values = keys[whole:], values[whole:]
    if len(keys):
        yield keys, values


def near_duplicates(documents: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    fingerprint is 16 hexadecimal digits; component_id is the smallest doc_id that links
    reach. Null and empty texts have fingerprint zero and link like any other; rows with
    equal fingerprints are one node of the link graph, however many they are. A null
    doc_id never names a group unless all its members' ids are null.
    """
    marked = cut(documents.select("doc_id", fingerprint_column(F.col("text"), words).alias("fp")))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return with_groups(marked, max_bits).select("doc_id", digits.alias("fingerprint"), "component_id")


def with_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """``marked`` (doc_id, fp, ...) with component, a fingerprint that stands for the group, and component_id."""
    distinct = cut(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    groups = connected_components(bucket_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    named = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("fp", "component", "component_id"), "fp")


def keep_one_per_group(documents: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` without near duplicates: one row of each group, with its own columns.

    That is the row with the smallest doc_id, a null one only if the group has no other. Of
    rows that repeat both that id and its text, one stays; of different texts under one id,
    each is judged by its own group.
    """
    version = F.xxhash64("text")
    marked = cut(documents.select("doc_id", version.alias("version"), fingerprint_column(F.col("text"), words).alias("fp")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")).alias("first")
    kept = with_groups(marked, max_bits).groupBy("component").agg(first)
    kept = kept.select(F.col("first.doc_id").alias("_kept_id"), F.col("first.version").alias("_kept_version"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (version == F.col("_kept_version"))
    return documents.join(kept, same).dropDuplicates(["_kept_id", "_kept_version"]).select(documents.columns)
