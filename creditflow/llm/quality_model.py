"""Score text quality with a factorisation machine.

Features are a text's distinct words (hashed), statistics of its structure and
its recorded length, each statistic cut into ranges.  Every feature has a
weight and a short vector; two features that occur together add the product of
their vectors.  The sum over all pairs equals half the difference between the
squared sum and the sum of squares, so scoring takes linear time.
"""

from __future__ import annotations

from math import log2
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from creditflow.llm.common import read_documents

WORD_BITS = 15
STATISTICS, RANGES = 9, 16
FEATURES = (1 << WORD_BITS) + STATISTICS * RANGES
FACTORS = 8
#: At most so many labelled documents are used for fitting, picked by a hash of their id.
TRAINING_ROWS = 8_000
EPOCHS, BATCH, RATE, DECAY = 6, 128, 0.05, 1e-4
#: Few rows are gone through more often, until at least so many steps are made.
LEAST_STEPS = 200
WORD_SHARE = 0.3
THRESHOLD = 0.3
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#*$%&|<>!"


def features(text: str | None, n_chars: int | None) -> np.ndarray:
    """Numbers of the features that a text has."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    distinct = set(words)
    n = max(len(words), 1)
    shares = (
        (len(raw) - len(raw.translate(None, SYMBOLS))) / n,
        (len(raw) - len(raw.translate(None, UPPER))) / max(len(raw), 1),
        sum(map(eq, words, words[1:])) / n,
        1 - len(distinct) / n,
        raw.count(b".") / n,
        raw.count(b"\n") / n,
    )
    sizes = (len(words), len(raw) // n, -1 if n_chars is None else max(n_chars, 0))
    ranges = [min(int(share * 6 + (share > 0)), RANGES - 1) for share in shares]
    ranges += [RANGES - 1 if size < 0 else min(int(log2(size + 1)), RANGES - 2) for size in sizes]
    hashed = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)) >> np.uint64(64 - WORD_BITS)
    return np.concatenate([np.unique(hashed.astype(np.int64)), (1 << WORD_BITS) + np.arange(STATISTICS) * RANGES + ranges])


def values(rows: list[np.ndarray]) -> np.ndarray:
    """Words share ``WORD_SHARE`` per text, so that rare words do not stand in for structure; statistics weigh one each."""
    return np.concatenate([
        np.concatenate([np.full(len(row) - STATISTICS, WORD_SHARE / max(len(row) - STATISTICS, 1) ** 0.5), np.ones(STATISTICS)]) for row in rows
    ])


class Machine:
    def __init__(self, seed: int = 7):
        self.bias = np.zeros(1)
        self.weights = np.zeros(FEATURES)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (FEATURES, FACTORS))

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        return self.forward(rows)[0]

    def forward(self, rows: list[np.ndarray]):
        flat, x = np.concatenate(rows), values(rows)
        starts = np.cumsum([0] + [len(row) for row in rows[:-1]])
        scaled = self.vectors[flat] * x[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1)
        total = self.bias[0] + np.add.reduceat(self.weights[flat] * x, starts) + pairs
        return 1 / (1 + np.exp(-np.clip(total, -30, 30))), flat, x, scaled, sums

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> None:
        """Adaptive gradient descent on the log loss, in a fixed random order."""
        order = np.random.default_rng(seed)
        squares = [np.full_like(part, 1e-6) for part in (self.bias, self.weights, self.vectors)]
        epochs = max(EPOCHS, -(-LEAST_STEPS * BATCH // len(rows))) if rows else 0
        for _ in range(epochs):
            for some in np.array_split(order.permutation(len(rows)), -(-len(rows) // BATCH)):
                chosen = [rows[at] for at in some]
                score, flat, x, scaled, sums = self.forward(chosen)
                error = (score - labels[some]) / len(some)
                each = np.repeat(np.arange(len(some)), [len(row) for row in chosen])
                slope = error[each] * x
                weights = np.bincount(flat, slope, FEATURES) + DECAY * self.weights
                pull = slope[:, None] * (sums[each] - scaled)
                vectors = np.stack([np.bincount(flat, column, FEATURES) for column in pull.T], axis=1) + DECAY * self.vectors
                for part, gradient, square in zip((self.bias, self.weights, self.vectors), (error.sum(keepdims=True), weights, vectors), squares):
                    square += gradient**2
                    part -= RATE * gradient / np.sqrt(square)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Machine:
    """Fit on ``labels`` (``doc_id, quality``), at most ``rows`` of them."""
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)

    def run(batches):
        for batch in batches:
            found = [features(text, n) for text, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64())), batch.column(3)], ["doc_id", "features", "quality"])

    found = (
        documents.select("doc_id", "text", F.col("n_chars").cast("long"))
        .join(F.broadcast(chosen), "doc_id")
        .select(F.col("doc_id").cast("long"), "text", "n_chars", F.col("quality").cast("int"))
        .mapInArrow(run, "doc_id long, features array<long>, quality int")
        .toPandas()
        .sort_values(["doc_id", "quality"])
    )
    machine = Machine()
    machine.fit(found["features"].tolist(), found["quality"].to_numpy(float))
    return machine


def score_quality(documents: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id, score`` for every document; null and empty texts are scored by
    their structure alone."""
    model = documents.sparkSession.sparkContext.broadcast(machine)

    def run(batches):
        for batch in batches:
            texts, lengths, scores = batch.column(1).to_pylist(), batch.column(2).to_pylist(), []
            for start in range(0, len(texts), BATCH):
                part = slice(start, start + BATCH)
                scores.append(model.value.score([features(*one) for one in zip(texts[part], lengths[part])]))
            if texts:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    columns = [F.col("doc_id").cast("long"), "text", F.col("n_chars").cast("long")]
    return documents.select(*columns).mapInArrow(run, "doc_id long, score double")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = fit_quality(documents, read_documents(spark, data_dir, "labels").where(~held_out))
    return score_quality(documents, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
