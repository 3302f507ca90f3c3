"""Keep token totals by source, language and tokenizer up to date from changes.

A change inserts, deletes or revises a document.  It turns into signed counts:
plus the tokens of the new text, minus those of the old one.  A batch of
changes is committed as its sums, under the batch's name: first the sums are
written, then a note that they are complete.  Totals are the sum over batches.
Attempts that died half-way have no note and never count; a batch committed
again counts once.
"""

from __future__ import annotations

import base64
import os
import uuid

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.workspace import run_folder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER = "byte_bpe_50k.tiktoken"
KEYS = ["source", "lang", "tokenizer"]


def signed_counts(changes: DataFrame, ranks_file: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens``: one signed row per text
    that a change adds or takes away.

    ``changes`` has ``source, lang, text`` as they are after the change and
    ``old_source, old_lang, old_text`` as they were, and ``kind``: insert (only
    the new counts), delete (only the old) or revise (both).  A null text has no
    tokens but counts as a document; changes of another kind have no effect.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shared = changes.sparkSession.sparkContext.broadcast(ranks)
    name = os.path.basename(ranks_file)

    def run(batches):
        encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            counts = [len(encoding.encode_ordinary(text)) if text else 0 for text in batch.column(3).to_pylist()]
            signs = batch.column(2).to_pylist()
            columns = [batch.column(0), batch.column(1), pa.array([name] * len(counts), pa.string()), batch.column(2)]
            tokens = pa.array([sign * count for sign, count in zip(signs, counts)], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, tokens], [*KEYS, "documents", "tokens"])

    added = changes.where("kind in ('insert', 'revise')").select("source", "lang", F.lit(1).cast("long").alias("sign"), "text")
    gone = changes.where("kind in ('delete', 'revise')").select(
        F.col("old_source").alias("source"), F.col("old_lang").alias("lang"), F.lit(-1).cast("long").alias("sign"), F.col("old_text").alias("text")
    )
    return added.unionByName(gone).mapInArrow(run, "source string, lang string, tokenizer string, documents long, tokens long")


def commit_batch(counts: DataFrame, store: str, batch: str) -> None:
    """Add a batch's sums to the store.  Nothing is ever overwritten."""
    attempt = uuid.uuid4().hex
    (
        counts.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
        .write.mode("append").parquet(f"{store}/sums")
    )
    complete = counts.sparkSession.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
    complete.write.mode("append").parquet(f"{store}/complete")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer.  Of several
    complete attempts at a batch, one counts.  The store needs at least one."""
    sums = spark.read.parquet(f"{store}/sums")
    valid = spark.read.parquet(f"{store}/complete").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (
        sums.join(valid, ["batch", "attempt"]).groupBy(*KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 or tokens <> 0")
    )


def totals_after(batches: list[tuple[str, DataFrame]], tokenizer_dir: str | None = None) -> DataFrame:
    """Commit named batches of changes to a new store, in order, and return its totals."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    spark = batches[0][1].sparkSession
    store = run_folder(spark, "token-rollup")
    for name, changes in batches:
        commit_batch(signed_counts(changes, ranks_file), store, name)
    return totals(spark, store)
