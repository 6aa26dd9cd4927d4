"""Mixing documents so that domains meet target weights, with soft membership.

A classifier trained on labelled documents gives each document a probability per domain. A
document of n tokens then adds n times these to the domains' totals. Non-negative rates,
how often each document is to be used, are fitted by projected-gradient least squares so
that the expected tokens of every domain match its target.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import cut, with_outputs

BUCKETS = 4096  # hashed words that the classifier knows
STEPS_OF_ONE = 64  # probabilities are rounded to this part, so that equal ones share a rate


def word_shares(text: str | None) -> tuple[np.ndarray, int]:
    """(square roots of hashed words' shares, number of words)."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS
    return np.sqrt(np.bincount(hashes, minlength=BUCKETS) / max(1, len(words))).astype(np.float32), len(words)


@dataclass(frozen=True)
class DomainModel:
    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights + self.bias
        e = np.exp(z - z.max(axis=1, keepdims=True, initial=-np.inf))
        return e / e.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, most_rows: int = 4000, steps: int = 300) -> DomainModel:
    """Softmax regression on at most ``most_rows`` rows of ``labelled`` (text, domain).

    Rows are taken in hash order of their text. Rows without a domain teach nothing; without
    any labelled row the model has no domains.
    """
    known = labelled.where("domain is not null").select("text", "domain")
    rows = known.orderBy(F.xxhash64("text", "domain")).limit(most_rows).collect()
    domains = tuple(sorted({r.domain for r in rows}))
    if not domains:
        return DomainModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    x = np.array([word_shares(r.text)[0] for r in rows])
    y = np.eye(len(domains), dtype=np.float32)[[domains.index(r.domain) for r in rows]]
    model = DomainModel(domains, np.zeros((BUCKETS, len(domains)), np.float32), np.log(y.mean(0)))
    for _ in range(steps):
        d = (model.probabilities(x) - y) / len(x)
        model.weights[:] -= 8 * (x.T @ d + 1e-5 * model.weights)
        model.bias[:] -= d.sum(0)
    return model


def posterior_column(model: DomainModel):
    """Struct of the token count and each domain's probability in whole parts of ``STEPS_OF_ONE``."""
    kind = pa.struct([("tokens", pa.int64()), ("parts", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<tokens:bigint,parts:array<int>>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for i in range(0, len(texts), 512):
                shares, sizes = zip(*(word_shares(t.as_py()) for t in texts[i : i + 512]))
                parts = np.rint(model.probabilities(np.array(shares)) * STEPS_OF_ONE).astype(int).tolist()
                rows += [{"tokens": n, "parts": p} for n, p in zip(sizes, parts)]
            yield pa.array(rows, kind)

    return classify


def rate_after(steps: list[list[float]], parts: str = "parts"):
    """The rate of a row with the column ``parts`` after the given gradient steps, from 1, never below 0."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in steps])

    def dot(step: Column) -> Column:
        return F.aggregate(F.zip_with(parts, step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)

    return F.aggregate(moves, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - dot(step)))


def fit_rates(
    cells: DataFrame, targets: np.ndarray, most_steps: int = 200, tolerance: float = 1e-3
) -> tuple[list[list[float]], float]:
    """Gradient steps that bring each domain's expected tokens to ``targets``, and the error left.

    The error is the largest distance of a domain from its target, as a share of the largest
    target; it stays above ``tolerance`` where the targets cannot be met.

    ``cells`` (parts, tokens) has the tokens of all documents with equal probabilities. A
    step sums the domains' totals over all cells on the cluster; only those sums reach the
    Spark driver. Errors count relative to a domain's present size, which makes steps of
    one safe, and a domain that no document may belong to is left out.
    """
    share = [F.sum(F.col("parts")[k] / STEPS_OF_ONE * F.col("tokens") * F.col("rate")) for k in range(len(targets))]
    steps: list[list[float]] = []
    present, left = None, 0.0
    while len(targets):
        totals = np.array(cells.withColumn("rate", rate_after(steps)).agg(*share).first(), dtype=object)
        totals = np.array([t or 0.0 for t in totals])
        present = totals if present is None else present
        error = np.where(present > 0, (totals - targets) / np.maximum(present, 1e-9), 0.0)
        left = float(np.abs(np.where(present > 0, totals - targets, 0)).max() / max(1.0, targets.max()))
        if left <= tolerance or len(steps) == most_steps:
            break
        steps.append((error / STEPS_OF_ONE).tolist())
    return steps, left


def mix_to_targets(documents: DataFrame, model: DomainModel, weights: dict[str, float] | None = None) -> DataFrame:
    """``documents`` with n_tokens, domain, rate, copies and target_error.

    ``weights`` are the domains' target shares of all tokens, equal if not given; domains
    not named get none. rate is the fitted number of uses of a document and copies a whole
    number with that mean, drawn from a hash of doc_id and text. No row is dropped: one
    that is not to be used has copies 0. A null or empty text has no tokens and does not
    change the totals. target_error, the same in every row, says how far the fitted rates
    leave a domain from its target, as a share of the largest target. A model without domains
    uses every document once. Input columns of these names are replaced.
    """
    wanted = np.array([(weights or dict.fromkeys(model.domains, 1.0)).get(d, 0.0) for d in model.domains])
    placed = cut(documents.withColumn("_placed", posterior_column(model)(F.col("text"))))
    cells = cut(placed.select("_placed.*").groupBy("parts").agg(F.sum("tokens").alias("tokens")))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    steps, left = fit_rates(cells, total * wanted / max(wanted.sum(), 1e-9))
    likeliest = F.array_position("_placed.parts", F.array_max("_placed.parts")).cast("int")
    names = F.array(*[F.lit(d) for d in model.domains]).cast("array<string>")
    rated = placed.withColumn("_rate", rate_after(steps, "_placed.parts"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    outputs = F.struct(
        F.col("_placed.tokens").alias("n_tokens"),
        F.get(names, likeliest - 1).alias("domain"),
        F.col("_rate").alias("rate"),
        F.floor(F.col("_rate") + chance).cast("int").alias("copies"),
        F.lit(left).alias("target_error"),
    )
    return with_outputs(rated, outputs, ["n_tokens", "domain", "rate", "copies", "target_error"]).drop("_placed", "_rate")
