"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts a symbol from the two before it. A symbol is a word seen often enough to
have vectors of its own, the ending of any other word, or the end of the text; the
probability of a word with a given ending is its smoothed share of that ending's words. Each
position's context symbol has a vector, their sum meets vectors of the predicted symbol.

Symbols are dealt into classes, about as many as each has members. The probability of a
symbol is that of its class times that within the class, both normalised, so those of all
tokens sum to one at the cost of two short sums. Vectors are trained by noise-contrastive
estimation in every task on its own texts, and averaged between rounds, so that words with
vectors and training steps both grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import cut

WORDS = 95  # words that have vectors of their own in a small corpus
GROWTH = 0.4  # in a larger one there are as many as this power of its tokens, 9,000 for 8 billion
ENDINGS = 95  # symbols for endings of all other words, beside one for any other ending
ENDING = 3  # bytes of an ending
KNOWN = 200_000  # frequent words whose counts every task holds; counts of others are joined
FLUSH = 500_000  # distinct words that a task holds before it passes them on
CHUNK = 2048  # positions that are scored at once
ROUNDS = 3  # times that vectors are averaged; each round trains on its own part of the texts
HELD = 1_000_000  # positions that a task trains on at once, and about the tokens that it reads in a round
LEAST_STEPS = 400  # training steps of all tasks in a round, however small the corpus is


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def slices(batch: pa.RecordBatch, column: str, rows: int = 128) -> Iterator[list[list[bytes]]]:
    for i in range(0, len(batch), rows):
        yield [words_of(t) for t in batch[column].slice(i, rows).to_pylist()]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all ``texts`` (column text), combined in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = list(counts)
            columns = [pa.array(words, pa.binary()), pa.array([w[-ENDING:] for w in words], pa.binary()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

        for batch in batches:
            for texts in slices(batch, "text"):
                counts.update(chain.from_iterable(texts))
                if len(counts) > FLUSH:
                    yield flush()
        yield flush()

    found = texts.select("text").mapInArrow(count, "word binary, ending binary, n long")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Lexicon:
    """Counts of frequent words, and the symbol of every word."""

    index: dict[bytes, int]
    log_counts: np.ndarray  # log10(count + 0.5) by index, then that of the end of a text
    symbols: np.ndarray
    endings: dict[bytes, int]
    log_totals: np.ndarray  # log10 of each symbol's smoothed total; 0 for a symbol that is one word
    frequency: np.ndarray  # share of each symbol among all tokens
    words: int  # symbols that are one word; the last two are any other ending and the end of a text

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(indexes, symbols, starts) of all tokens in turn, with two ends before each text.

        Words outside the index have index -1. ``starts`` is where each text's tokens begin.
        """
        lengths = np.array([len(t) + 3 for t in texts])
        end = len(self.index)
        padded = chain.from_iterable(chain((None, None), t, (None,)) for t in texts)
        tokens = list(padded)
        indexes = np.fromiter(map(self.index.get, tokens, repeat(-1)), np.int64, len(tokens))
        symbols = self.symbols[indexes]
        starts = np.cumsum(lengths) - lengths + 2
        ends = np.concatenate([starts - 2, starts - 1, starts - 3 + lengths]) if len(texts) else starts
        indexes[ends], symbols[ends] = end, self.symbols[end]
        rare = np.flatnonzero(indexes < 0)
        symbols[rare] = [self.endings.get(tokens[i][-ENDING:], len(self.frequency) - 2) for i in rare]
        return indexes, symbols, starts


def build_lexicon(counts: DataFrame, texts: int) -> Lexicon:
    """Choose symbols and gather counts; ``texts`` is the number of training texts."""
    # A threshold on counts picks the words, so that no task sends more than are kept.
    sizes = np.array(counts.groupBy("n").count().orderBy(F.desc("n")).collect(), np.int64).reshape(-1, 2)
    fitting = sizes[np.cumsum(sizes[:, 1]) <= KNOWN, 0]
    top = counts.where(F.col("n") >= int(fitting[-1] if len(fitting) else 1 << 62)).select("word", "n").toArrow()
    known = sorted(zip((-top["n"].to_numpy()).tolist(), top["word"].to_pylist()))
    often, index = np.array([-n for n, _ in known], np.int64), {word: i for i, (_, word) in enumerate(known)}
    # Words that are as frequent as the first without vectors have none either.
    most = max(WORDS, int(sizes.prod(axis=1).sum() ** GROWTH))
    least = int(often[most]) + 1 if len(often) > most else 2
    words = int((often >= least).sum())
    by_ending = counts.where(F.col("n") < least).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v"))
    chosen = by_ending.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()
    total = by_ending.agg(F.sum("n").alias("n"), F.sum("v").alias("v")).first()
    endings = {bytes(r.ending): words + i for i, r in enumerate(chosen)}
    other, end = words + ENDINGS, words + ENDINGS + 1
    smoothed, frequency = np.ones(end + 1), np.full(end + 1, 0.5)
    for r in chosen:
        smoothed[endings[bytes(r.ending)]] = r.n + 0.5 * (r.v + 1)
        frequency[endings[bytes(r.ending)]] += r.n
    left = [(total[c] or 0) - sum(r[c] for r in chosen) for c in ("n", "v")]
    smoothed[other] = left[0] + 0.5 * (left[1] + 1)
    frequency[:words] += often[:words]
    frequency[other:] += [left[0], texts]
    symbols = [i if i < words else endings.get(w[-ENDING:], other) for i, w in enumerate(index)]
    log_counts = np.log10(np.r_[often, texts] + 0.5)
    return Lexicon(
        index, log_counts, np.array(symbols + [end], np.int32), endings, np.log10(smoothed), frequency / frequency.sum(), words
    )


def log_shares(z: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of each row's softmax at its chosen column; ``z`` is used up."""
    z -= z.max(axis=1, keepdims=True)
    picked = z[np.arange(len(z)), chosen]
    np.exp(z, out=z)
    return picked - np.log(z.sum(axis=1))


class Vectors:
    """Parameters of the model over symbols dealt into classes of ``size`` neighbours.

    ``parts`` holds the vectors of the first and second context symbol, those of predicted
    classes and symbols, and the biases of both. Before training, every context predicts the
    plain frequencies.
    """

    def __init__(self, frequency: np.ndarray, dimensions: int = 32, parts: list[np.ndarray] | None = None):
        n = len(frequency)
        self.size = int(np.ceil(np.sqrt(n)))
        classes = -(-n // self.size)
        shares = np.zeros(classes * self.size)
        shares[:n] = frequency
        self.members = shares.reshape(classes, self.size)
        self.classes = self.members.sum(axis=1)
        self.members = self.members / self.classes[:, None]
        if parts is None:
            with np.errstate(divide="ignore"):
                biases = [np.log(self.classes), np.maximum(np.log(self.members), -1e4)]
            context = np.random.default_rng(5).normal(0, 0.1, (2, n, dimensions))
            parts = [*context, np.zeros((classes, dimensions)), np.zeros((classes, self.size, dimensions)), *biases]
        self.parts = [x.astype(np.float32) for x in parts]

    def by_class(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(class, positions) of the symbols of each class."""
        own = symbols // self.size
        order = np.argsort(own, kind="stable")
        edges = np.flatnonzero(np.r_[True, np.diff(own[order]) > 0, True]) if len(own) else []
        for i, j in zip(edges, edges[1:]):
            yield int(own[order[i]]), order[i:j]

    def log_probabilities(self, a: np.ndarray, b: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol after the pair (a, b) before it."""
        first, second, top, out, top_bias, bias = self.parts
        context, total = first[a] + second[b], np.empty(len(symbols), np.float32)
        for i in range(0, len(symbols), CHUNK):  # scores of a chunk stay in the processor's cache
            at = slice(i, i + CHUNK)
            total[at] = log_shares(context[at] @ top.T + top_bias, symbols[at] // self.size)
        for k, of_class in self.by_class(symbols):
            for i in range(0, len(of_class), CHUNK):
                at = of_class[i : i + CHUNK]
                total[at] += log_shares(context[at] @ out[k].T + bias[k], symbols[at] % self.size)
        return total / np.log(10)


class Trainer:
    """Noise-contrastive estimation by Adagrad.

    For each position the model learns to tell the class that followed from ``NOISE`` classes
    drawn by frequency, and the symbol that followed from as many of its class.
    """

    NOISE = 64
    RATE = 0.15

    def __init__(self, vectors: Vectors, seed: int):
        self.vectors, self.rng = vectors, np.random.default_rng(seed)
        self.squares = [np.full_like(x, 1e-2) for x in vectors.parts]

    def contrast(self, context: np.ndarray, out: np.ndarray, bias: np.ndarray, frequency: np.ndarray, true: np.ndarray) -> np.ndarray:
        """Slope of the loss by each score: positive for noise taken as real, negative for the true one."""
        drawn = self.rng.multinomial(self.NOISE, frequency).astype(np.float32)
        penalty = np.log(np.maximum(self.NOISE * frequency, 1e-9)).astype(np.float32)
        real = 1 / (1 + np.exp(-np.clip(context @ out.T + bias - penalty, -30, 30)))
        slope = real * drawn
        rows = np.arange(len(true))
        slope[rows, true] -= 1 - real[rows, true]
        return slope

    def move(self, part: int, at, gradient: np.ndarray) -> None:
        self.squares[part][at] += gradient * gradient
        self.vectors.parts[part][at] -= self.RATE * gradient / np.sqrt(self.squares[part][at])

    def step(self, a: np.ndarray, b: np.ndarray, symbols: np.ndarray) -> None:
        v = self.vectors
        first, second, top, out, top_bias, bias = v.parts
        context = first[a] + second[b]
        slope = self.contrast(context, top, top_bias, v.classes, symbols // v.size)
        back = slope @ top
        self.move(2, slice(None), slope.T @ context)
        self.move(4, slice(None), slope.sum(axis=0))
        for k, at in v.by_class(symbols):
            slope = self.contrast(context[at], out[k], bias[k], v.members[k], symbols[at] % v.size)
            back[at] += slope @ out[k]
            self.move(3, k, slope.T @ context[at])
            self.move(5, k, slope.sum(axis=0))
        for part, own in ((0, a), (1, b)):
            order = np.argsort(own, kind="stable")
            edges = np.flatnonzero(np.r_[True, np.diff(own[order]) > 0])
            self.move(part, own[order[edges]], np.add.reduceat(back[order], edges, axis=0))


def train_round(texts: DataFrame, lexicon: Broadcast, vectors: Vectors, tasks: int, batch: int = 4096) -> Vectors:
    """``vectors`` after every task has trained on its own ``texts``, averaged by positions trained on."""
    before = texts.sparkSession.sparkContext.broadcast(vectors.parts)
    groups = int(np.ceil(np.sqrt(tasks)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = lexicon.value, TaskContext.get().partitionId()
        own = Vectors(known.frequency, parts=[x.copy() for x in before.value])
        trainer, held, size, seen = Trainer(own, number), [], 0, 0

        def learn() -> int:
            a, b, w = (np.concatenate(x) for x in zip(*held))
            steps, least = 0, 1 if seen else max(1, LEAST_STEPS // tasks)
            while steps < least:  # whole passes, so that every position counts alike
                order = trainer.rng.permutation(len(w))
                for i in range(0, len(w), batch):
                    at = order[i : i + batch]
                    trainer.step(a[at], b[at], w[at])
                    steps += 1
            return len(w)

        for record in batches:
            for texts in slices(record, "text"):
                _, s, starts = known.encode(texts)
                inside = np.ones(len(s) - 2, bool)
                inside[np.concatenate([starts[1:] - 4, starts[1:] - 3])] = False  # the ends put before a text
                held.append([s[i : len(s) - 2 + i][inside] for i in range(3)])
                size += int(inside.sum())
                if size > HELD:
                    seen, held, size = seen + learn(), [], 0
        if size:
            seen += learn()
        if seen:
            weighted = b"".join((x * np.float32(seen / HELD)).tobytes() for x in own.parts)
            yield pa.RecordBatch.from_pydict({"part": [number % groups], "seen": [seen / HELD], "sums": [weighted]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32) for x in rows["sums"])
        return pa.table({"part": rows["part"][:1], "seen": [sum(rows["seen"].to_pylist())], "sums": [total.tobytes()]})

    kind = "part long, seen double, sums binary"
    trained = texts.select("text").coalesce(tasks).mapInArrow(train, kind).groupBy("part").applyInArrow(add, kind)
    total, seen = 0.0, 0
    # The sums reach the Spark driver one after another, in as few jobs as there are sums.
    for row in trained.coalesce(groups).toLocalIterator():
        total, seen = total + np.frombuffer(row.sums, np.float32), seen + row.seen
    before.destroy()
    if not seen:
        return vectors
    ends = np.cumsum([x.size for x in vectors.parts])[:-1]
    parts = [x.reshape(old.shape) for x, old in zip(np.split(total / seen, ends), vectors.parts)]
    return Vectors(lexicon.value.frequency, parts=parts)


@dataclass(frozen=True)
class LanguageModel:
    shared: Broadcast  # the lexicon, as every task has it
    vectors: Vectors
    counts: DataFrame
    tokens: int
    distinct: int

    @property
    def lexicon(self) -> Lexicon:
        return self.shared.value


def fit_language_model(texts: DataFrame) -> LanguageModel:
    """Train on every row of ``texts`` (column text); null texts are empty ones."""
    counts = cut(word_counts(texts))
    number = texts.count()
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    lexicon = build_lexicon(counts, number)
    tokens, vectors = (total.n or 0) + number, Vectors(lexicon.frequency)
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    tasks = 1 + tokens // (ROUNDS * HELD)
    for part in range(ROUNDS):
        vectors = train_round(texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part), shared, vectors, tasks)
    return LanguageModel(shared, vectors, counts, tokens, total.v + (number > 0))


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words and one end per text, so an empty or null text has one. n_known
    counts tokens seen in training. base_score is the log10 probability of the text under
    smoothed word frequencies, score that under the model. Repeated ids keep their rows.
    """
    known, trained = model.shared, documents.sparkSession.sparkContext.broadcast(model.vectors)
    schema = "row long, doc_id long, n_tokens long, n_known long, base double, model double, rare array<struct<word:binary,n:int>>"
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())]))
    seen_end = model.tokens > 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, vectors = known.value, trained.value
        row, end = TaskContext.get().partitionId() << 33, len(lexicon.frequency) - 1
        logs = np.r_[lexicon.log_counts, 0.0]  # index -1: added by the join
        for batch in batches:
            at = 0
            for texts in slices(batch, "text"):
                indexes, s, starts = lexicon.encode(texts)
                within = vectors.log_probabilities(s[:-2], s[1:-1], s[2:]).astype(np.float64)
                word = logs[indexes[2:]]
                spelled = np.where((s[2:] >= lexicon.words) & (s[2:] != end), word - lexicon.log_totals[s[2:]], 0.0)
                stops = np.r_[starts[1:] - 2, len(s)]
                spans = list(zip(starts - 2, stops - 2))
                rare = [Counter(w for w, i in zip(t, indexes[a + 2 : b + 2]) if i < 0) if (indexes[a + 2 : b + 2] < 0).any() else {} for t, (a, b) in zip(texts, spans)]
                columns = [
                    pa.array(row + np.arange(len(texts))),
                    batch["doc_id"].slice(at, len(texts)).cast(pa.int64()),
                    pa.array([b - a for a, b in spans], pa.int64()),
                    pa.array([int((indexes[a + 2 : b + 2] >= 0).sum()) - (not seen_end) for a, b in spans], pa.int64()),
                    pa.array([word[a:b].sum() for a, b in spans], pa.float64()),
                    pa.array([within[a:b].sum() + spelled[a:b].sum() for a, b in spans], pa.float64()),
                    pa.array([[{"word": w, "n": n} for w, n in r.items()] for r in rare], rare_type),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_known", "base", "model", "rare"])
                at, row = at + len(texts), row + len(texts)

    scored = cut(documents.select("doc_id", "text").mapInArrow(score, schema))
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
    counted = rare.join(model.counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("found"),
    )
    all_mass = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(counted, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * all_mass).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )
