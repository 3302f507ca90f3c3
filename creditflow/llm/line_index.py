"""Drop lines that an earlier document already holds.

The lines found in several documents are indexed by a minimal perfect hash,
cut into shards of bounded size.  A shard is one row of arrays: displacements
that lead a line's hash to its own slot, and in that slot the line's
fingerprint, the number of documents holding it and the smallest of their
ids.  Documents send 128-bit line hashes, never lines, to the shards and read
the answer from one slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creditflow.llm.common import ASCII_SPACE, hash128, read_documents, stored

MIN_KEY_LENGTH = 10
SHARD_KEYS = 4096
#: Slots are derived from 30-bit windows of a hash; this many windows are tried.
HASH_WINDOWS = 34
SHARD_SCHEMA = (
    "shard long, bucket_shift int, displacements array<int>, fingerprints array<long>,"
    " documents array<long>, owners array<long>"
)


def line_hashes(documents: DataFrame) -> DataFrame:
    """``doc_id, line_no, high, low``: the hashed key of each line long enough to be compared."""

    def run(batches):
        for batch in batches:
            ids, lines, highs, lows = [], [], [], []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                for number, line in enumerate((text or "").split("\n")):
                    key = line.strip(ASCII_SPACE)
                    if len(key) >= MIN_KEY_LENGTH:
                        high, low = hash128(key.encode("utf-8", "surrogatepass").lower())
                        ids.append(doc_id)
                        lines.append(number)
                        highs.append(high)
                        lows.append(low)
            columns = [pa.array(ids, pa.int64()), pa.array(lines, pa.int32()), pa.array(highs, pa.int64()), pa.array(lows, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line_no", "high", "low"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, line_no int, high long, low long"
    )


def place_keys(high: np.ndarray, low: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Give each of n hashes its own slot among n.

    Returns the shift that spreads keys over buckets, one displacement per
    bucket, and the slot of each key.  Large buckets are placed first; a
    displacement picks a window of the hash and an offset to add to it.
    """
    n = len(high)
    high, low = high.view(np.uint64), low.view(np.uint64)
    offsets = np.arange(n)
    for shift in range(8, 40):
        buckets = (high >> np.uint64(shift)) % np.uint64(n // 2 + 1)
        displacements = np.zeros(n // 2 + 1, np.int32)
        slots, free = np.empty(n, np.int64), np.ones(n, bool)
        order = np.argsort(buckets, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
        for keys in sorted(members, key=len, reverse=True):
            for window in range(HASH_WINDOWS):
                start = ((low[keys] >> np.uint64(window)) & np.uint64(0x3FFFFFFF)).astype(np.int64) % n
                if len(set(start.tolist())) < len(keys):
                    continue
                fits = free[(start[:, None] + offsets) % n].all(axis=0)
                offset = int(fits.argmax())
                if fits[offset]:
                    slots[keys] = (start + offset) % n
                    free[slots[keys]] = False
                    displacements[buckets[keys[0]]] = window * n + offset
                    break
            else:
                break
        else:
            return shift, displacements, slots
    raise ValueError("no minimal perfect hash found: two keys have equal hashes")


def build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    shift, displacements, slots = place_keys(lines["high"].to_numpy(), lines["low"].to_numpy())
    by_slot = np.argsort(slots)
    column = lambda name: lines[name].to_numpy()[by_slot]
    return pd.DataFrame({
        "shard": [lines["shard"].iloc[0]],
        "bucket_shift": [shift],
        "displacements": [displacements],
        "fingerprints": [column("low")],
        "documents": [column("documents")],
        "owners": [column("owner")],
    })


def index_repeated_lines(hashes: DataFrame) -> tuple[DataFrame, int]:
    """The shards over all lines found in at least two documents, and their number."""
    repeated = stored(
        hashes.groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("last"),
            F.count(F.lit(1)).alias("documents"),
        )
        .where("owner < last")
        .drop("last"),
        "repeated-lines",
    )
    shards = max(1, -(-repeated.count() // SHARD_KEYS))
    index = repeated.withColumn("shard", F.expr(f"pmod(high, {shards}L)")).groupBy("shard").applyInPandas(build_shard, SHARD_SCHEMA)
    return stored(index, "line-index"), shards


def lines_to_drop(documents: DataFrame) -> DataFrame:
    """``doc_id, dropped_lines``: numbers of the lines an earlier document holds."""
    hashes = stored(line_hashes(documents), "line-hashes")
    index, shards = index_repeated_lines(hashes)
    slot = (
        "pmod((shiftrightunsigned(low, displacement div size(fingerprints)) & 1073741823)"
        " + displacement % size(fingerprints), size(fingerprints))"
    )
    return (
        hashes.withColumn("shard", F.expr(f"pmod(high, {shards}L)"))
        .join(index, "shard")
        .withColumn(
            "displacement",
            F.expr("displacements[int(pmod(shiftrightunsigned(high, bucket_shift), size(displacements)))]"),
        )
        .withColumn("slot", F.expr(f"int({slot})"))
        .where("fingerprints[slot] = low and owners[slot] < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias("dropped_lines"))
    )


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Each text without the lines of the given numbers; a null list drops none."""
    return pd.Series([
        text if text is None or numbers is None
        else "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)
        for text, numbers in zip(texts, dropped)
        for gone in [() if numbers is None else set(numbers.tolist())]
    ], dtype=object)


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, their text without the lines that a smaller ``doc_id`` holds.

    Lines compare without outer white space and with A-Z in lower case; those
    under ten characters always stay.  A null text stays null, and a document
    may end up with an empty text.  Rows without an id keep all their lines.
    """
    dropped = lines_to_drop(documents).withColumnsRenamed({"doc_id": "__id", "dropped_lines": "__dropped"})
    kept = documents.join(dropped, documents["doc_id"] == dropped["__id"], "left").withColumn(
        "text", without_lines("text", "__dropped")
    )
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return kept.select(*[F.col(f"`{name}`") for name in documents.columns])


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of the text left."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    dropped = lines_to_drop(documents)
    return documents.join(dropped, "doc_id", "left").select(
        "doc_id",
        F.expr("coalesce(char_length(text) - char_length(replace(text, '\\n', '')), 0) + 1L").alias("n_lines"),
        F.expr("size(coalesce(dropped_lines, array()))").cast("long").alias("n_dropped"),
        F.sha2(F.coalesce(without_lines("text", "dropped_lines"), F.lit("")), 256).alias("kept_sha256"),
    )
