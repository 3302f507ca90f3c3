"""Encode documents as BPE tokens, working out each shared chunk of text once.

A rolling hash over a text's bytes decides where chunks end, so a passage
falls into the same chunks in every document that holds it.  Each distinct
chunk is encoded once, and its tokens go to all documents with the chunk.

A chunk's tokens are only right next to its neighbours if both sides agree on
where a token begins.  They agree wherever white space follows a visible
character: no token crosses that place, whatever surrounds it.  Hence each
join between chunks is encoded anew, from the last such place before it to the
first one after it.  If a chunk has none, the repair reaches through it into
the next chunk.

Most documents share no chunk and are encoded where they are read.  A bitmap of
chunk hashes found more than once tells them from the others; where it errs, a
document travels without need.  The others are dealt over blocks.  A block gets
each shared chunk it needs once, so a chunk found in a third of all documents
stays small work for any one task.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.common import mix, read_documents
from creditflow.llm.token_rollup import PATTERN

TOKENIZER = "byte_bpe_50k.json"
#: A chunk has at least so many bytes, and ends where the hash's highest bits are zero.
LEAST_CHUNK_BYTES = 256
END_BITS = 9
BLOCK_DOCUMENTS = 256
#: Chunks are worked out once for so many blocks, which bounds the list of blocks that need one.
SPAN_BLOCKS = 4096
#: Slots of the bitmap per document, and the most slots it gets (32 MB).
SLOTS_PER_DOCUMENT = 64
MOST_SLOTS = 1 << 28
BITMAP_SLOTS = 1 << 15
#: Random numbers by byte value, for the rolling hash.
GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunks_of(text: bytes) -> list[bytes]:
    """The text's chunks, in order; joined, they are the text."""
    codes = np.frombuffer(text, np.uint8)
    rolling, width = GEAR[codes], 1
    while width < 32:
        # Each step doubles the number of bytes that a hash covers.
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
        width *= 2
    ends = np.flatnonzero(rolling < 1 << 32 - END_BITS)
    # A character's bytes stay together.
    ends = ends[(codes[ends] & 0xC0) != 0x80]
    out, start = [], 0
    while True:
        at = int(np.searchsorted(ends, start + LEAST_CHUNK_BYTES))
        if at == len(ends):
            break
        out.append(text[start : ends[at]])
        start = int(ends[at])
    return [*out, text[start:]] if start < len(text) else out


def agreed_places(chunk: bytes) -> tuple[int, int] | None:
    """The first and the last place where a token begins in any surroundings, if there is one."""
    codes = np.frombuffer(chunk, np.uint8)
    visible = (codes[:-1] > 0x20) & (codes[:-1] < 0x7F)
    places = np.flatnonzero(visible & ((codes[1:] == 0x20) | (codes[1:] == 0x0A))) + 1
    return (int(places[0]), int(places[-1])) if len(places) else None


@functools.lru_cache(2)
def encoding_of(definition: str) -> tiktoken.Encoding:
    """The encoding that a tokenizer file in JSON form defines.

    The file writes bytes as visible characters: those visible in Latin-1 stand
    for themselves, the others follow from U+0100 on.
    """
    model = json.loads(definition)
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    bytes_of = {chr(byte): byte for byte in visible} | {chr(0x100 + at): byte for at, byte in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    ranks = {
        bytes(map(bytes_of.__getitem__, token)): number
        for token, number in model["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: bytes) -> np.ndarray:
    return encoding.encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all", disallowed_special=())


def id_type(encoding: tiktoken.Encoding) -> np.dtype:
    """The smallest type that holds every token of the encoding."""
    return np.min_scalar_type(encoding.max_token_value)


def key_of(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def slot_of(key: bytes, slots: int) -> int:
    return int.from_bytes(key[:8], "little") % slots


def chunked(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [chunks_of(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist()]


def repeated_slots(documents: DataFrame, slots: int) -> np.ndarray:
    """One bit for each slot into which more than one chunk falls."""

    def run(batches):
        for batch in batches:
            found = [slot_of(key_of(chunk), slots) for chunks in chunked(batch) for chunk in chunks]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["slot"])

    maps = (
        documents.select("text").mapInArrow(run, "slot long").groupBy("slot").count().where("count > 1")
        .groupBy(F.expr(f"slot div {BITMAP_SLOTS}").alias("part"))
        .agg(F.bitmap_construct_agg(F.expr(f"slot % {BITMAP_SLOTS}")).alias("bits"))
    )
    bits = np.zeros((slots // BITMAP_SLOTS, BITMAP_SLOTS // 8), np.uint8)
    for part, found in maps.collect():
        bits[part] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def join_chunks(encoding: tiktoken.Encoding, chunks: list[tuple[bytes, bytes | None, bytes]]) -> np.ndarray:
    """The tokens of a whole text from its chunks: ``(head, ids, tail)`` each.

    ``ids`` are the tokens between a chunk's agreed places, as packed integers;
    head and tail are the text outside them.  A chunk that has no agreed places, or
    that no other document shares, is all head.
    """
    packed = id_type(encoding)
    parts, open_text = [], b""
    for head, ids, tail in chunks:
        open_text += head
        if ids is not None:
            parts += [token_ids(encoding, open_text), np.frombuffer(ids, packed)]
            open_text = tail
    return np.concatenate([*parts, token_ids(encoding, open_text)])


def with_ids(doc_ids: list[int | None], tokens: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, tokens)])
    joined = pa.array(np.concatenate([np.empty(0, np.int32), *tokens]).astype(np.int32))
    listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), joined)
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), listed], ["doc_id", "ids"])


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids``: the tokens of each whole text.

    A null or empty text has no tokens.  The name of a special token counts as
    that token wherever it stands in a text.  Every row is encoded, repeated ones
    and those without an id too; only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as lines:
        definition = spark.sparkContext.broadcast(lines.read())
    size = documents.count()
    slots = min(MOST_SLOTS, max(BITMAP_SLOTS, 1 << (SLOTS_PER_DOCUMENT * size).bit_length()))
    repeated = spark.sparkContext.broadcast(repeated_slots(documents, slots))
    blocks = size // BLOCK_DOCUMENTS + 1
    dealt = documents.select(
        F.expr(f"pmod(xxhash64(doc_id, text), {blocks}L)").alias("block"), F.col("doc_id").cast("long"), "text"
    )

    def keyed(batch: pa.RecordBatch):
        """``block, doc_id, chunks, keys`` of each document; a chunk that is surely not shared has no key."""
        bits = repeated.value
        for block, doc_id, chunks in zip(batch.column("block").to_pylist(), batch.column("doc_id").to_pylist(), chunked(batch)):
            keys = [key_of(chunk) for chunk in chunks]
            found = [slot_of(key, slots) for key in keys]
            yield block, doc_id, chunks, [key if bits[slot >> 3] >> (slot & 7) & 1 else None for key, slot in zip(keys, found)]

    def encode_alone(batches):
        encoding = encoding_of(definition.value)
        for batch in batches:
            alone = [(doc_id, b"".join(chunks)) for _, doc_id, chunks, keys in keyed(batch) if not any(keys)]
            yield with_ids([doc_id for doc_id, _ in alone], [token_ids(encoding, text) for _, text in alone])

    def shared_chunks(batches):
        for batch in batches:
            found = {(block, key): chunk for block, _, chunks, keys in keyed(batch) for chunk, key in zip(chunks, keys) if key}
            columns = [pa.array([block for block, _ in found], pa.int64()), pa.array([key for _, key in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found.values(), pa.binary())], ["block", "key", "chunk"])

    def encode_chunks(batches):
        encoding = encoding_of(definition.value)
        packed = id_type(encoding)
        for batch in batches:
            heads, ids, tails = [], [], []
            for chunk in batch.column("chunk").to_pylist():
                first, last = agreed_places(chunk) or (len(chunk), None)
                heads.append(chunk[:first])
                ids.append(None if last is None else token_ids(encoding, chunk[first:last]).astype(packed).tobytes())
                tails.append(None if last is None else chunk[last:])
            columns = [batch.column("blocks"), batch.column("key"), *[pa.array(part, pa.binary()) for part in (heads, ids, tails)]]
            yield pa.RecordBatch.from_arrays(columns, ["blocks", "key", "head", "ids", "tail"])

    def sharing_documents(batches):
        """Documents as lists of keys, and of the chunks that have none."""
        names, binaries = ["block", "doc_id", "keys", "own"], pa.list_(pa.binary())
        for batch in batches:
            rows = [row for row in keyed(batch) if any(row[3])]
            own = [[None if key else chunk for chunk, key in zip(chunks, keys)] for _, _, chunks, keys in rows]
            columns = [pa.array([row[at] for row in rows], kind) for at, kind in ((0, pa.int64()), (1, pa.int64()), (3, binaries))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(own, binaries)], names)

    def assemble(batches):
        encoding = encoding_of(definition.value)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, block in groupby(rows, key=itemgetter(0)):
            known, ids, tokens = {}, [], []
            for _, key, *parts, doc_id, keys, own in block:
                if keys is None:
                    known[key] = parts
                else:
                    ids.append(doc_id)
                    tokens.append(join_chunks(encoding, [known[key] if key else (chunk, None, None) for key, chunk in zip(keys, own)]))
            yield with_ids(ids, tokens)

    encoded = (
        dealt.mapInArrow(shared_chunks, "block long, key binary, chunk binary")
        .groupBy("key", F.expr(f"block div {SPAN_BLOCKS}"))
        .agg(F.first("chunk").alias("chunk"), F.collect_set("block").alias("blocks"))
        .select("blocks", "key", "chunk")
        .mapInArrow(encode_chunks, "blocks array<long>, key binary, head binary, ids binary, tail binary")
        .select(F.explode("blocks").alias("block"), "key", "head", "ids", "tail")
    )
    sharing = dealt.mapInArrow(sharing_documents, "block long, doc_id long, keys array<binary>, own array<binary>")
    joined = (
        encoded.unionByName(sharing, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", F.col("keys").isNotNull())
        .select("block", "key", "head", "ids", "tail", "doc_id", "keys", "own")
        .mapInArrow(assemble, "doc_id long, ids array<int>")
    )
    return dealt.mapInArrow(encode_alone, "doc_id long, ids array<int>").unionByName(joined)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows with a further column ``text``, decoded from ``ids``; special tokens become their names."""
    with open(tokenizer_file, encoding="utf-8") as lines:
        definition = encoded.sparkSession.sparkContext.broadcast(lines.read())

    @F.pandas_udf("string")
    def decoded(ids):
        encoding = encoding_of(definition.value)
        return ids.map(lambda tokens: encoding.decode_bytes(tokens).decode("utf-8", "replace"))

    return encoded.withColumn("text", decoded("ids"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: the number of tokens, and digests of the tokens and of the text decoded from them."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    encoded = encode_documents(read_documents(spark, data_dir), tokenizer_file)
    return decode_documents(encoded, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
