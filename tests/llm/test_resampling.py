"""The draw towards a target collection, against a count in plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from carecast.llm.resampling import resampling_ranks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
BUCKETS = 64  # few, so that runs share buckets


def features(text, longest):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % BUCKETS for run in runs]


def expected(documents, target, longest, percent, least_words):
    known = [(i, *features(text, longest)) for i, text in documents]
    source = Counter(b for _, _, runs in known for b in runs)
    wanted = Counter(b for text in target for b in features(text, longest)[1])
    total, target_total = sum(source.values()), sum(wanted.values())
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (total + BUCKETS) / ((source[b] + 1) * (target_total + BUCKETS))))
        for b in range(BUCKETS)
    ]
    rows = []
    for i, n_words, runs in known:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs)
        rows.append((i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    fit = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = {id(r): n for n, r in enumerate(fit[: percent * len(fit) // 100], 1)}
    return [(*r[:4], drawn.get(id(r))) for r in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_ranks_equal_a_plain_count(spark, longest):
    rng = random.Random(8)
    words = ["Alpha", "beta", "ÉCOLE", "école", "x1", "漢字", "don't", "a-b", "_"]
    # Invented texts, with repeated rows, a missing id, a missing text and runs of separators.
    documents = [(i, " ,\n".join(rng.choices(words, k=rng.randint(0, 12)))) for i in range(150)]
    documents += [documents[3], documents[3], (None, "alpha beta alpha beta"), (900, None), (901, " -- ")]
    target = ["alpha beta", "école x1", None]
    got = resampling_ranks(
        spark.createDataFrame(documents, "doc_id long, text string").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
        longest=longest, buckets=BUCKETS, percent=30, least_words=4,
    ).collect()

    def in_order(rows):
        return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is not None, x or 0) for x in r))

    assert in_order(got) == in_order(expected(documents, target, longest, 30, 4))


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resampling_ranks(nothing, one).collect() == []
    row = resampling_ranks(one, nothing, least_words=1, percent=100).collect()[0]
    assert (row.n_features, row["rank"]) == (3, 1)
