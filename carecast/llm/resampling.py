"""Documents drawn so that their words are spread as in a target collection.

Runs of words are hashed into buckets. A bucket gains where the target uses it more than the
documents do, and a document weighs as much as its runs gain. Random numbers of a Gumbel
distribution, added to the weights, turn the highest scores into a draw without replacement
whose chances follow the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import cut

# Words are ASCII letters and digits and all characters beyond ASCII; the rest separates them.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_WORDS = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def run_patterns(longest: int) -> list[regex.Pattern]:
    """For each length up to ``longest``, a pattern of that many words from border to border."""
    return [regex.compile(rb"(?<![^ ])[^ ]+" + rb" [^ ]+" * more + rb"(?![^ ])") for more in range(longest)]


def word_runs(text: bytes | None, patterns: list[regex.Pattern]) -> Iterator[bytes]:
    """All runs of words of a UTF-8 text in lower case, joined by single spaces; runs may overlap."""
    words = b" ".join((text or b"").lower().translate(TO_WORDS).split())
    for pattern in patterns:
        for found in pattern.finditer(words, overlapped=True):
            yield found.group()


def hashed_runs(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, runs): every text's runs as bucket numbers, 4 bytes each."""

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = run_patterns(longest)
        for batch in batches:
            n_words, runs = [], []
            for text in batch["text"].cast(pa.binary()):
                own = [np.fromiter(map(crc32, word_runs(text.as_py(), [p])), np.uint32) % buckets for p in patterns]
                n_words.append(len(own[0]))
                runs.append(np.concatenate(own).astype(np.uint32).tobytes())
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(runs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(hash_runs, "doc_id long, n_words long, runs binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall in each bucket; every task adds up its own before they are summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch["runs"]:
                total += np.bincount(np.frombuffer(runs.as_py(), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = hashed.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in target and source, rounded down."""
    s, t, buckets = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def resampling_ranks(
    documents: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    percent: int = 10,
    least_words: int = 20,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``documents``.

    Features are all runs of 1 to ``longest`` words of the column text, repeats counted. Of the
    documents with ``least_words`` words or more, the ``percent`` of 100 with the highest scores
    are drawn (rounded down) and numbered in that order, ties by doc_id; the others have no
    rank. Null texts have no words and weigh 0. Each row is drawn for itself, so rows that
    repeat a doc_id and text score alike and take neighbouring ranks; a null doc_id hashes as
    empty text and ties before others. ``target`` needs only a column text and may be empty.
    """
    hashed = cut(hashed_runs(documents, longest, buckets))
    wanted = hashed_runs(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gain = gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(r.as_py(), np.uint32) for r in batch["runs"]]
            n, weight = pa.array([len(r) for r in runs], pa.int64()), pa.array([int(gain[r].sum()) for r in runs], pa.int64())
            names = ["doc_id", "n_words", "n_features", "weight"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], n, weight], names)

    weighed = hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighed.select("*", score.alias("score"), (F.col("n_words") >= least_words).alias("fit"))

    # Sorted over all tasks: a row's place is its place in its own task behind those of the tasks before.
    order = (F.desc("fit"), F.desc("score"), F.asc("doc_id"))
    ranged = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut(ranged.withColumn("place", F.monotonically_increasing_id()))
    task, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"), F.count_if("fit").alias("fit")).orderBy("task").collect()
    drawn, before = sum(r.fit for r in sizes) * percent // 100, 0
    starts = []
    for r in sizes:
        starts.append((r.task, before))
        before += r.n
    starts = placed.sparkSession.createDataFrame(starts, "task long, start long")
    rank = F.col("start") + within + 1
    ranked = placed.withColumn("task", task).join(F.broadcast(starts), "task")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (rank <= drawn), rank).alias("rank"))
