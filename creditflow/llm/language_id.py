"""Tell the language of a text with naive Bayes over hashed character trigrams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.common import read_documents

BUCKET_BITS = 15
SMOOTHING = 0.5
#: Characters that are turned into trigrams at once.
CHUNK_CHARACTERS = 400_000
UNDETERMINED = "und"


def chunks(texts: list):
    """Ranges of texts that hold about ``CHUNK_CHARACTERS`` together."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARACTERS:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)


def trigrams(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """The trigram buckets of all texts in a row, and where each text starts.
    Trigrams across two texts get the bucket after the last."""
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer(("\0".join(lowered) + "\0\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = codes[:-2] * np.uint32(2654435761) ^ codes[1:-1] * np.uint32(2246822519) ^ codes[2:] * np.uint32(3266489917)
    buckets = ((hashes ^ (hashes >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
    buckets[codes[1:-1] == 0] = 1 << BUCKET_BITS
    return buckets, np.cumsum([0] + [len(text) + 1 for text in lowered[:-1]])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages found in ``lang`` and a matrix of log-probabilities, one column
    per language and one row per bucket; the last row holds the class priors."""
    size = (1 << BUCKET_BITS) + 1

    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                own = [texts[at] for at in np.flatnonzero(langs == lang)]
                total = counts.setdefault(lang, np.zeros(size, np.int64))
                for start, end in chunks(own):
                    total[:-1] += np.bincount(trigrams(own[start:end])[0], minlength=size)[:-1]
                total[-1] += len(own)
        for lang, total in counts.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found.astype(np.int32)), pa.array(total[found])], ["lang", "bucket", "n"]
            )

    counted = (
        labelled.where("lang is not null and text is not null").select("text", "lang")
        .mapInArrow(run, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(counted["lang"].unique())
    table = np.zeros((size, len(langs)))
    table[counted["bucket"], [langs.index(lang) for lang in counted["lang"]]] = counted["n"]
    smooth = table[:-1] + SMOOTHING
    priors = table[-1:] / max(table[-1].sum(), 1)
    return langs, np.log(np.concatenate([smooth / smooth.sum(axis=0), priors])).astype(np.float32)


def predict_languages(documents: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its text alone.

    The score is the probability of the predicted language among those
    learned.  A null text, one without a letter, and any text where no language
    was learned gets ``und`` with score 0.
    """
    model = documents.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        priors = model.value[-1] if langs else None
        weights = np.concatenate([model.value[:-1], np.zeros((1, len(langs)), np.float32)])
        for batch in batches:
            texts, names, scores = batch.column(1).to_pylist(), [], []
            for start, end in chunks(texts):
                part = texts[start:end]
                if langs:
                    buckets, starts = trigrams(part)
                    likely = np.add.reduceat(weights[buckets], starts, axis=0, dtype=np.float64) + priors
                    share = np.exp(likely - likely.max(axis=1, keepdims=True))
                    best, share = share.argmax(axis=1), 1 / share.sum(axis=1)
                for at, text in enumerate(part):
                    known = bool(langs) and text is not None and any(map(str.isalpha, text))
                    names.append(langs[best[at]] if known else UNDETERMINED)
                    scores.append(float(share[at]) if known else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    langs, table = learn_languages(documents.where(~held_out))
    return predict_languages(documents, langs, table).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
