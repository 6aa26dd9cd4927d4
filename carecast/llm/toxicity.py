"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. A piece
of text that the toxic dictionary shortens more than the ordinary one resembles toxic
text. The difference in compressed length is taken per window, and a document is judged
by how many of its windows reach each length difference, with thresholds calibrated on
labelled documents that the dictionaries have not seen.

A window is one distinct word, written three times: the fixed cost of a zstandard frame
would otherwise hide the few bytes that a short word saves. Equal windows compress
equally, so each is compressed once per worker.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import labelled_ids, with_outputs

REPEATS = 3
GAINS = range(1, 10)  # length differences, in bytes, that get a calibrated weight
SEGMENT = range(5, 13)  # byte lengths of dictionary segments
SHARED_WORDS = 1500  # ordinary words that both dictionaries hold
EVIDENCE = 18.0  # log-likelihood a segment needs to count as toxic, not chance
CACHE = 1_000_000  # window lengths kept per worker


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


@dataclass
class ToxicityModel:
    """Dictionary contents and the calibrated weight of each length difference."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    bias: float
    _gain: dict[bytes, int] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k in ("toxic", "ordinary", "weights", "bias")} | {"_gain": {}}

    def gains(self, words: set[bytes]) -> dict[bytes, int]:
        """Bytes that the toxic dictionary saves over the ordinary one, per window."""
        known = self._gain
        new = [w for w in words if w not in known]
        if new:
            if len(known) + len(new) > CACHE:
                known = self._gain = {}
                new = list(words)
            if "_pair" not in self.__dict__:
                self._pair = [compressor(d) for d in (self.ordinary, self.toxic)]
            plain, toxic = (c.compress for c in self._pair)
            for w in new:
                window = b" " + (w + b" ") * REPEATS
                known[w] = len(plain(window)) - len(toxic(window))
        return {w: known[w] for w in words}

    def features(self, text: str | None) -> np.ndarray:
        """Log counts of distinct windows at each length difference, and of all of them."""
        words = set(words_of(text))
        counts = np.zeros(len(GAINS) + 1)
        if words:
            gains = np.clip(list(self.gains(words).values()), 0, GAINS[-1])
            counts[:-1] = np.bincount(gains, minlength=GAINS[-1] + 1)[GAINS[0] :]
        counts[-1] = len(words)
        return np.log1p(counts)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.features(text) @ self.weights + self.bias))))


def compressor(content: bytes) -> zstd.ZstdCompressor:
    reach = max(16, (len(content) + (1 << 10)).bit_length())  # the window spans the whole dictionary
    settings = zstd.ZstdCompressionParameters(
        window_log=reach, hash_log=reach + 1, chain_log=reach + 1, search_log=4, min_match=5, target_length=32,
        strategy=zstd.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0,
        format=zstd.FORMAT_ZSTD1_MAGICLESS,
    )
    words = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstd.ZstdCompressor(dict_data=words, compression_params=settings)


def contexts(texts: list[str | None]) -> Counter:
    """In how many different two-word contexts each word stands; copied passages count once."""
    ids: dict[bytes, int] = {b"": 0}
    pairs = [np.zeros(0, np.int64)]
    for text in texts:
        own = np.array([0, *(ids.setdefault(w, len(ids)) for w in words_of(text))], np.int64)
        pairs.append(np.unique(own[:-1] << 32 | own[1:]))
    counts = np.bincount(np.unique(np.concatenate(pairs)) & 0xFFFFFFFF, minlength=len(ids))
    return Counter({w: int(counts[i]) for w, i in ids.items() if i})


def segments(counts: Counter, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """(hash, count, position, letters) of every segment of ``length`` bytes within words.

    Words are framed by white space, so that a segment can mark where one begins or ends.
    """
    letters = b"".join(b" " + w + b" " for w in counts)
    sizes = np.array([len(w) + 2 for w in counts], np.int64)
    if len(letters) < length:
        return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, np.int64), letters
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    at = np.flatnonzero(left >= length)
    values, hashes = np.frombuffer(letters, np.uint8).astype(np.uint64), np.zeros(len(at), np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + values[at + i] + np.uint64(1)
    return hashes, np.repeat(np.array(list(counts.values()), float), sizes)[at], at, letters


def evidence(a: np.ndarray, b: np.ndarray, total: int, others_total: int) -> np.ndarray:
    """Log-likelihood that ``a`` toxic and ``b`` ordinary contexts are no chance, 0 if the rates are too close.

    Where toxic contexts outnumber ordinary ones, both classes weigh the same.
    """
    b = b * max(1.0, total / others_total)
    others_total = max(total, others_total)
    share = total / (total + others_total)
    found = a * np.log(np.maximum(a, 1e-9) / (a + b + 1e-9) / share) + b * np.log(np.maximum(b, 1e-9) / (a + b + 1e-9) / (1 - share))
    return np.where((a >= 4) & (a / total >= 9 * b / others_total), found, 0.0)


def toxic_segments(toxic: Counter, ordinary: Counter) -> bytes:
    """All segments that toxic text holds far more often than chance allows, the best last.

    A segment counts by the words that no better segment stands in, so that the many
    endings of one toxic stem do not enter as segments of their own.
    """
    totals, ranked = (max(1, sum(toxic.values())), max(1, sum(ordinary.values()))), []
    for length in SEGMENT:
        hashes, n, at, letters = segments(toxic, length)
        known, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if not len(known):
            continue
        a = np.bincount(place, weights=n)
        others, n, _, _ = segments(ordinary, length)
        place = np.minimum(np.searchsorted(known, others), len(known) - 1)
        same = known[place] == others
        b = np.bincount(place[same], weights=n[same], minlength=len(known))
        found = evidence(a, b, *totals)
        for i in np.flatnonzero(found >= EVIDENCE):
            ranked.append((found[i] * (length - 3), letters[at[first[i]] : at[first[i]] + length], b[i]))
    holders: dict[bytes, list[bytes]] = {piece: [] for _, piece, _ in ranked}
    for word in toxic:
        framed = b" " + word + b" "
        for piece in {framed[i : i + n] for n in SEGMENT for i in range(len(framed) - n + 1)} & holders.keys():
            holders[piece].append(word)
    chosen, explained = [], set()
    for _, piece, b in sorted(ranked, reverse=True):
        left = [w for w in holders[piece] if w not in explained]
        if evidence(sum(toxic[w] for w in left), b, *totals) >= EVIDENCE:
            chosen.append(piece)
            explained.update(left)
    return b"".join(reversed(chosen))


def train(texts: list[str | None], toxic: list[int], toxic_share: float) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and calibrate on the rest.

    ``toxic_share`` is the share of toxic documents where the model will be used; the
    sample may hold another. Without texts of both classes every score is that share.
    """
    rows = list(dict.fromkeys(zip(texts, toxic)))
    bias = log(max(toxic_share, 1e-4) / max(1 - toxic_share, 1e-4))
    if len({y for _, y in rows}) < 2:
        return ToxicityModel(b" ", b" ", np.zeros(len(GAINS) + 1), bias)
    by_class = [[t for t, y in rows if y == k] for k in (0, 1)]
    seen = [[t for i, t in enumerate(own) if i % 3 or len(own) < 6] for own in by_class]
    unseen = [[t for i, t in enumerate(own) if i % 3 == 0 or len(own) < 6] for own in by_class]

    ordinary, special = contexts(seen[0]), toxic_segments(contexts(seen[1]), contexts(seen[0]))
    common = [w for w, _ in ordinary.most_common(SHARED_WORDS + 600 + len(special) // 2)]
    filler = (b" " + b" ".join(common[SHARED_WORDS:]) + b" " * len(special))[: len(special)]
    shared, hard = common[:SHARED_WORDS][::-1], []
    spread = Counter(w for t in seen[0] for w in set(words_of(t)))
    for _ in range(4):
        base = b" " + b" ".join(shared + hard) + b" "
        model = ToxicityModel(base + special, base + filler, np.zeros(len(GAINS) + 1), bias)
        frequent = {w for w, n in spread.items() if n >= 3}
        wrong = [w for w, gain in model.gains(frequent).items() if gain >= 2]
        if not wrong:
            break
        hard += sorted(wrong, key=spread.__getitem__)[-400:]

    x = np.array([model.features(t) for own in unseen for t in own])
    y = np.repeat([0.0, 1.0], [len(own) for own in unseen])
    importance = np.where(y == 1, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean()))
    model.weights, model.bias = logistic(x, y, importance)
    model._gain = {}
    return model


def logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge-penalised logistic regression, by Newton's method."""
    design, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    penalty = np.r_[np.full(x.shape[1], ridge), 1e-3]
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (importance * (p - y)) + penalty * w
        curvature = (design * (importance * p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        w -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and twice as many ordinary labelled documents.

    ``labels`` holds doc_id and toxic (0 or 1; other rows are left out). The bound keeps
    the training texts, which the Spark driver reads whole, to some tens of megabytes.
    """
    shares = {r[0]: r[1] for r in labels.where(F.col("toxic").isin(0, 1)).groupBy("toxic").count().collect()}
    ids = labelled_ids(labels, "toxic", (2 * per_class, per_class))
    picked = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = picked.select("text", "label").collect()
    share = shares.get(1, 0) / max(1, sum(shares.values()))
    texts, toxic = [r.text for r in rows], [r.label for r in rows]
    del rows
    return train(texts, toxic, share)


def toxicity_column(model: ToxicityModel):
    """Scores of a text column; a null or empty text has no windows and gets the score of that."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``documents`` with score (0 to 1) and predicted (1 from ``threshold`` on).

    Whole texts are scored. A null or empty text has no windows and gets the score of
    that; other columns pass through, and input columns named score or predicted are
    replaced.
    """
    scored = F.struct(toxicity_column(model)(F.col("text")).alias("score"))
    out = with_outputs(documents, scored, ["score"]).drop("predicted")
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
