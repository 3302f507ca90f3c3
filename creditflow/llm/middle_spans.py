"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at two places counted in units: a
unit is a word of A-Z letters, or any other character.  The text's bytes fall
into blocks of fixed length.  A Fenwick tree over the blocks holds the number
of units and of characters that begin in each.  Descending the tree finds the
block in which a unit begins; only that block is then searched for the place.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.common import read_documents

BLOCK_BYTES = 1024
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of 100 documents, so many are rearranged, and of 100 of those, so many start with the suffix.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
SEED = 1


class Cut(NamedTuple):
    """A place between two units: its byte, and the characters before it."""

    byte: int
    characters: int


class UnitTree:
    """Counts of units and characters by block of a text's UTF-8 bytes."""

    def __init__(self, text: bytes):
        self.codes = np.frombuffer(text, np.uint8)
        characters = (self.codes & 0xC0) != 0x80
        letters = ((self.codes | 0x20) - np.uint8(ord("a"))) < 26
        self.units = characters.copy()
        self.units[1:] &= ~(letters[1:] & letters[:-1])
        self.characters = characters
        blocks = -(-len(text) // BLOCK_BYTES)
        self.sums = np.zeros((blocks + 1, 2), np.int64)
        if blocks:
            starts = np.arange(0, len(text), BLOCK_BYTES)
            self.sums[1:, 0] = np.add.reduceat(self.units, starts, dtype=np.int64)
            self.sums[1:, 1] = np.add.reduceat(characters, starts, dtype=np.int64)
        self.total = int(self.sums[:, 0].sum())
        step = 1
        while step <= blocks:
            # Node i sums the blocks (i - lowest bit of i, i].
            nodes = np.arange(2 * step, blocks + 1, 2 * step)
            self.sums[nodes] += self.sums[nodes - step]
            step *= 2

    def cut_before(self, unit: int) -> Cut:
        """The place where a unit begins, counted from 0; beyond the last one, the text's end."""
        node, units, characters = 0, 0, 0
        step = 1 << len(self.sums).bit_length()
        while step:
            if node + step < len(self.sums) and units + self.sums[node + step, 0] <= unit:
                node += step
                units += int(self.sums[node, 0])
                characters += int(self.sums[node, 1])
            step //= 2
        start = node * BLOCK_BYTES
        if start >= len(self.codes):
            return Cut(len(self.codes), characters)
        within = int(np.flatnonzero(self.units[start : start + BLOCK_BYTES])[unit - units])
        return Cut(start + within, characters + int(np.count_nonzero(self.characters[start : start + within])))


def rearrange(text: bytes, key: str) -> tuple[int, str, int | None, int | None, bytes]:
    """``(units, form, prefix characters, middle characters, new text)``; the key decides cuts and form."""
    tree = UnitTree(text)
    digest = hashlib.sha256(key.encode()).hexdigest()
    draws = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or draws[2] % 100 >= REARRANGED_PERCENT:
        return tree.total, "plain", None, None, text
    start, end = (tree.cut_before(unit) for unit in sorted(draw % (tree.total + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[: start.byte], text[start.byte : end.byte], text[end.byte :]
    if draws[3] % 100 < SUFFIX_FIRST_PERCENT:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return tree.total, form, start.characters, end.characters - start.characters, b"".join(parts)


def restore(text: bytes, form: str) -> bytes:
    """The original of a rearranged text."""
    if form == "plain":
        return text
    first, second = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    one, rest = text[len(first) :].split(second, 1)
    other, middle = rest.split(MIDDLE, 1)
    return one + middle + other if form == "psm" else other + middle + one


def fill_in_middle(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id, n_units, form, prefix_chars, middle_chars, text``: each text, rearranged.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for texts left as they are: empty ones, those that hold one of the
    marks already, and a tenth of the others; they have no cuts.  A null text is
    empty.  Cuts and form follow from the seed and ``doc_id`` alone, so reruns
    agree; rows without an id share theirs.  Only ``doc_id`` and ``text`` are read.
    """
    names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text"]

    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).cast(pa.binary()).to_pylist()
            keys = (f"{seed}:{'' if doc_id is None else doc_id}" for doc_id in ids.to_pylist())
            parts = list(zip(*map(rearrange, (text or b"" for text in texts), keys))) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(part, kind) for part, kind in zip(parts, types)]
            yield pa.RecordBatch.from_arrays([ids, *columns[:4], columns[4].cast(pa.string(), safe=False)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, text string"
    )


def original_texts(rearranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with a further column ``original``, rebuilt from text and form alone."""

    @F.pandas_udf("string")
    def rebuilt(texts, forms):
        return texts.combine(forms, lambda text, form: restore(text.encode("utf-8", "surrogatepass"), form).decode("utf-8", "surrogatepass"))

    return rearranged.withColumn("original", rebuilt("text", "form"))


def middle_report(spark, data_dir: str) -> DataFrame:
    """Per document: its units, how it was cut, and digests of the new text and of the original rebuilt from it."""
    return original_texts(fill_in_middle(read_documents(spark, data_dir))).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2("original", 256).alias("restored_sha256"),
    )
