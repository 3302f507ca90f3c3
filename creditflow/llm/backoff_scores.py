"""Score texts by how well the rest of the corpus predicts their words.

The score is stupid backoff: a word after another counts as often as the pair
occurs elsewhere, relative to the first word; a pair that occurs in no other
place falls back to ``BACKOFF`` times the word's own frequency.

Word counts come first, in a table of all words.  The counts of the most frequent
words, ``FREQUENT_WORDS`` at most, go to every task; rarer words are joined to the
table where a text's score needs their count, so every word has its own.
Pairs are counted in full: each text's pairs go, packed, to the partition
that their hash names, are counted there, meet their counts there, and return as
one sum per text and partition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from creditflow.llm.common import read_documents, stored, window_hashes

BACKOFF = 0.4
#: Words whose counts every task holds.
FREQUENT_WORDS = 500_000
#: Pairs that one partition counts; the number of partitions follows from the corpus.
PARTITION_PAIRS = 3_000_000
#: Words that are packed at once.
CHUNK_WORDS = 1_000_000
HASH_BYTES = 5
PACKED = (
    "bucket int, docs binary, lengths binary, hashes binary, counts binary, gains binary, rare binary, befores binary, afters binary, "
    "bases binary, words binary, starts binary"
)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words in order, with A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: the hash and count of every word."""

    def run(batches):
        for batch in batches:
            hashes = [word_hashes(text) for text in batch.column(0).to_pylist()]
            found, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])

    counted = documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(counted, "word-counts")


def least_frequent(counted: DataFrame, words: int) -> tuple[int, int]:
    """The lowest count that at most ``words`` words reach, and the number of words in the corpus."""
    sizes = counted.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    inside = sizes["n"][sizes["words"].cumsum() <= words]
    total = int((sizes["n"] * sizes["words"]).sum())
    return int(inside.min()) if len(inside) else total + 1, total


def sorted_counts(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in ascending order, and their counts."""
    words = counted.toPandas()
    hashes = words["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], words["n"].to_numpy(float)[order]


def chunks_of(batch: pa.RecordBatch):
    """Non-empty texts' ids and word hashes, about ``CHUNK_WORDS`` at a time; all
    other documents have no words."""
    ids, words, size = [], [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        hashes = word_hashes(text)
        if doc_id is not None and len(hashes):
            ids.append(doc_id)
            words.append(hashes)
            size += len(hashes)
        if size >= CHUNK_WORDS:
            yield ids, words
            ids, words, size = [], [], 0
    if ids:
        yield ids, words


def pack_pairs(documents: DataFrame, known: np.ndarray, counts: np.ndarray, total: int, buckets: int) -> DataFrame:
    """Rows of packed word pairs, one per chunk of documents and bucket.

    Per document: its id and its number of pairs in the bucket; in bucket 0 also
    the sum of its backoff scores, its words, and its first word if that is rare
    (else 0).  Per pair: the rest of its hash, its count in the document, what the
    score gains, apart from the pair's count, if the pair occurs elsewhere, and
    which of its words are rare (1: the first, 2: the second), with their hashes.
    Sums and gains leave out the counts of rare words.
    """
    spark = documents.sparkSession.sparkContext
    shared = spark.broadcast((known, np.log(counts)))

    def run(batches):
        known, logs = shared.value
        for batch in batches:
            for ids, words in chunks_of(batch):
                flat = np.concatenate(words)
                distinct, codes = np.unique(flat, return_inverse=True)
                at = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
                found = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
                count = np.where(found, logs[at] if len(known) else 0.0, 0.0)[codes]
                rare = ~found[codes]
                owner = np.repeat(np.arange(len(ids)), [len(one) for one in words])
                base = count - np.log(total)
                follows = owner[1:] == owner[:-1]
                starts = np.flatnonzero(np.concatenate([[True], ~follows]))
                starts = np.where(rare[starts], flat[starts], np.uint64(0))
                base[1:][follows] += np.log(BACKOFF)
                gain = (-count[:-1] - base[1:])[follows]
                pairs, owners = window_hashes(flat, 2)[follows], owner[1:][follows]
                order = np.lexsort((pairs, owners, pairs % np.uint64(buckets)))
                pairs, owners, gain = pairs[order], owners[order], gain[order]
                first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (owners[1:] != owners[:-1])])[: len(pairs)])
                times = np.diff(np.append(first, len(pairs)))
                pairs, owners, gain = pairs[first], owners[first], gain[first]
                at = np.flatnonzero(follows)[order][first]
                before, after, rare = flat[at], flat[at + 1], rare[at] + np.uint8(2) * rare[at + 1]
                bounds = np.searchsorted(pairs % np.uint64(buckets), np.arange(buckets + 1, dtype=np.uint64))
                bases, lengths = np.bincount(owner, base), np.bincount(owner)
                doc_ids = np.array(ids, np.int64)
                for bucket in range(buckets):
                    part = slice(bounds[bucket], bounds[bucket + 1])
                    per_doc = np.bincount(owners[part], minlength=len(ids))
                    present = np.arange(len(ids)) if bucket == 0 else np.flatnonzero(per_doc)
                    if len(present):
                        rest = (pairs[part] // np.uint64(buckets)).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                        values = [
                            doc_ids[present], per_doc[present].astype(np.int32), rest, times[part].astype(np.int32),
                            gain[part].astype(np.float32), rare[part], before[part][rare[part] & 1 > 0], after[part][rare[part] & 2 > 0],
                            *[column if bucket == 0 else column[:0] for column in (bases, lengths, starts)],
                        ]
                        arrays = [pa.array([bucket], pa.int32()), *[pa.array([value.tobytes()], pa.binary()) for value in values]]
                        yield pa.RecordBatch.from_arrays(arrays, [column.split()[0] for column in PACKED.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PACKED)


def score_bucket(packed: pd.DataFrame) -> pd.DataFrame:
    """Count all pairs of a bucket and sum up each document's share of the score.

    Where a score needs the logarithm of a rare word's count, a row of its own
    says how many times (``uses``).  In the other rows ``uses`` is 0, and ``word``
    only spreads them.
    """
    joined = lambda name, kind: np.frombuffer(b"".join(packed[name]), kind)
    docs, lengths, times = joined("docs", np.int64), joined("lengths", np.int32), joined("counts", np.int32)
    hashes = np.zeros((len(times), 8), np.uint8)
    hashes[:, :HASH_BYTES] = joined("hashes", np.uint8).reshape(-1, HASH_BYTES)
    _, codes = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)
    elsewhere = np.bincount(codes, times)[codes] - times if len(times) else np.zeros(0)
    gain = times * (np.log(np.maximum(elsewhere, 1)) + joined("gains", np.float32))
    owner = np.repeat(np.arange(len(docs)), lengths)
    score = np.bincount(owner, np.where(elsewhere > 0, gain, 0.0), len(docs))
    bases, words, starts = joined("bases", np.float64), joined("words", np.int64), joined("starts", np.int64)
    whole = len(bases) == len(docs)
    sums = pd.DataFrame({"doc_id": docs, "word": docs, "uses": 0, "score": score + bases if whole else score, "n_words": words if whole else 0})
    rare = joined("rare", np.uint8)
    first, second = np.flatnonzero(rare & 1), np.flatnonzero(rare & 2)
    divided, backed_off = elsewhere[first] > 0, elsewhere[second] == 0
    uses = [
        (docs[owner[first]][divided], joined("befores", np.int64)[divided], -times[first][divided]),
        (docs[owner[second]][backed_off], joined("afters", np.int64)[backed_off], times[second][backed_off]),
        (docs[: len(starts)][starts != 0], starts[starts != 0], np.ones(np.count_nonzero(starts), np.int32)),
    ]
    return pd.concat([sums, *[pd.DataFrame({"doc_id": d, "word": w, "uses": n, "score": 0.0, "n_words": 0}) for d, w, n in uses]])


def score_by_backoff(documents: DataFrame, frequent_words: int = FREQUENT_WORDS, partition_pairs: int = PARTITION_PAIRS) -> DataFrame:
    """``doc_id, n_words, score``: the mean natural logarithm of each word's backoff score.

    A document's own words do not vouch for themselves: a pair counts only where
    it occurs in another document.  Texts without words get no score (null).
    Ids are taken as unique; of repeated ids, words and scores add up.
    ``frequent_words`` decides how counts reach the texts, not what they are.
    """
    counted = count_words(documents)
    least, total = least_frequent(counted, frequent_words)
    known, counts = sorted_counts(counted.where(F.col("n") >= least))
    buckets = max(1, -(-total // partition_pairs))
    parts = pack_pairs(documents, known, counts, total, buckets).groupBy("bucket").applyInPandas(
        score_bucket, "doc_id long, word long, uses int, score double, n_words long"
    )
    # The logarithm of 1 is 0, so words that occur once need no row.
    rare = counted.where((F.col("n") < least) & (F.col("n") > 1)).withColumnRenamed("word", "rare_word").hint("shuffle_hash")
    scores = (
        parts.join(rare, (F.col("word") == F.col("rare_word")) & (F.col("uses") != 0), "left")
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum(F.col("score") + F.coalesce(F.col("uses") * F.log("n"), F.lit(0.0))).alias("sum"))
    )
    return documents.select(F.col("doc_id").cast("long")).join(scores, "doc_id", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0).cast("long")).alias("n_words"), (F.col("sum") / F.col("n_words")).alias("score")
    )


def backoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backoff score of every document."""
    return score_by_backoff(read_documents(spark, data_dir))
