"""Text quality learned from good examples and unlabelled text only.

Junk has no fixed look, so no document is trusted as a bad example. The classifier is
trained on trusted good documents and on unlabelled ones, which mix good and bad. It
minimises the non-negative unbiased risk: the unlabelled risk minus the good documents'
share of it, kept from going below zero, with that share (the class prior) estimated from
the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import with_outputs

UPPER = np.zeros(256, bool)
UPPER[65:91] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"]] = True
SENTENCE_ENDS = (b".", b"!", b"?", b":")


def features(text: str | None) -> np.ndarray:
    """Shares that describe how text is written, not what it says; all zero without words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.lower().split()
    if not words:
        return np.zeros(21)
    n = len(words)
    per_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = max(1, int(per_byte[65:91].sum() + per_byte[97:123].sum() + per_byte[128:].sum()))
    distinct = len(set(words))
    ends = b"".join([w[-1:] for w in words])
    end_bytes = np.bincount(np.frombuffer(ends, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    shares = np.array(
        [
            sum(map(eq, words, words[1:])) / n,
            sum(map(eq, words, words[2:])) / n,
            distinct / n,
            per_byte[UPPER].sum() / letters,
            per_byte[DIGIT].sum() / len(raw),
            per_byte[SYMBOL].sum() / len(raw),
            end_bytes[SYMBOL].sum() / n,
            sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines) / len(lines),
            end_bytes[[44, 46]].sum() / n,
            len(set(zip(words, words[1:]))) / n,
        ]
    )
    return np.r_[shares, np.sqrt(shares), np.log1p(n) / 10]


@dataclass(frozen=True)
class QualityModel:
    """One hidden layer over standardised features; ``prior`` is the estimated good share."""

    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        if not self.layers:
            return np.full(len(x), self.prior)
        return sigmoid(forward((x - self.mean) / self.scale, self.layers)[1])


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2[0]


def descend(x: np.ndarray, slopes, hidden: int = 12, steps: int = 600, rate: float = 0.02) -> tuple[np.ndarray, ...]:
    """Adam from a fixed start; ``slopes`` gives the risk's slope in each row's output."""
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, 0.3, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]
    ridge = 5 / len(x)  # fewer rows, smoother model
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        h, out = forward(x, layers)
        d = slopes(out)
        back = np.outer(d, layers[2]) * (1 - h * h)
        gradient = [x.T @ back + ridge * layers[0], back.sum(0), h.T @ d + ridge * layers[2], np.array([d.sum()])]
        for p, g, m, v in zip(layers, gradient, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimated share of good documents among unlabelled ones, from scores of both.

    Above any threshold, unlabelled text holds at least that share of what good text
    holds there, so the smallest ratio over thresholds that leave half of the good texts
    is the estimate. Where counting errs, it errs low: too high a share would excuse bad
    text, while too low a one only makes good text a little less certain.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.5, 25))
    return float(np.clip(min((unlabelled >= c).mean() / (good >= c).mean() for c in cuts), 0.01, 0.99))


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> QualityModel:
    """Fit on feature rows of good and unlabelled documents; ``prior`` overrides the estimate.

    With either set empty there is nothing to learn from, and every score is the prior
    (one half if that is not given).
    """
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(0), np.ones(0), (), 0.5 if prior is None else prior)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    x = (np.r_[good, unlabelled] - mean) / scale
    p = len(good)

    def apart(out: np.ndarray) -> np.ndarray:
        return np.r_[-sigmoid(-out[:p]) / p, sigmoid(out[p:]) / (len(x) - p)]

    if prior is None:
        layers = descend(x, apart, steps=300)
        out = forward(x, layers)[1]
        prior = class_prior(out[:p], out[p:])

    def risk(out: np.ndarray) -> np.ndarray:
        good_as_bad = prior * np.logaddexp(0, out[:p]).mean()
        rest = np.logaddexp(0, out[p:]).mean() - good_as_bad
        bad = np.r_[-prior * sigmoid(out[:p]) / p, sigmoid(out[p:]) / (len(x) - p)]
        if rest < 0:  # over-fitted: step back on this part alone until it is positive again
            return -bad
        return bad + np.r_[-prior * sigmoid(-out[:p]) / p, np.zeros(len(x) - p)]

    return QualityModel(mean, scale, descend(x, risk), prior)


def fit_quality(documents: DataFrame, labels: DataFrame, trusted: int = 10_000, unlabelled: int = 20_000) -> QualityModel:
    """Train on at most ``trusted`` good documents and ``unlabelled`` others.

    ``labels`` holds doc_id and quality; only rows of quality 1 are read from it. The
    unlabelled rows are drawn from all ``documents``. Both are taken in hash order of
    their ids. Only feature rows reach the Spark driver, never texts.
    """
    order = F.xxhash64("doc_id")
    known = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id")
    good = known.orderBy(order, "doc_id").limit(trusted).withColumn("good", F.lit(1))
    others = documents.where(F.col("doc_id").isNotNull()).select("doc_id").orderBy(order, "doc_id").limit(unlabelled)
    ids = good.unionByName(others.withColumn("good", F.lit(0)))
    picked = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    rows = picked.select("good", feature_column()(F.col("text")).alias("x"), "doc_id").orderBy("good", order, "doc_id").collect()
    x = {k: np.array([r.x for r in rows if r.good == k]) for k in (0, 1)}
    return train(x[1], x[0])


def feature_column():
    @F.arrow_udf("array<double>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return describe


def quality_column(model: QualityModel):
    """Scores of a text column; a null or empty text gets the score of all-zero features."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = np.array([features(t.as_py()) for t in texts]).reshape(len(texts), -1)
            yield pa.array(model.scores(x), pa.float64())

    return score


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``documents`` with score (0 to 1) and predicted (1 from ``threshold`` on).

    Whole texts are scored. A null or empty text has all-zero features and gets the score
    of those; other columns pass through, and input columns named score or predicted are
    replaced.
    """
    scored = F.struct(quality_column(model)(F.col("text")).alias("score"))
    out = with_outputs(documents, scored, ["score"]).drop("predicted")
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
