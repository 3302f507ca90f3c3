"""Line-first quality cleaning.

Each line of a text is judged by rules on punctuation (symbols after words,
shouting, a word over and over, long lines without any mark, lines that break
off), navigation (separator bars, menus of one entry a line) and boilerplate
(licences, copyright, cookies), and removed if it fails one.  A document that
loses too much of its text this way, or that fails the base rules (too few
words, too many words inside repeated eight-word windows), is rejected.
"""

from __future__ import annotations

import re
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.common import ASCII_SPACE, read_documents, window_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A document is rejected when more than this share of its word characters is in failed lines.
MAX_REMOVED_SHARE = 0.5

SEPARATORS = {b"|", b">", b">>", b"/", b"\xc2\xb7", b"\xe2\x80\xa2", b"\xc2\xbb"}
ODD_ENDING = re.compile(rb"(?:[#*$%&<>|]{2,}|!{2,})(?:\s|$)")
CAPITALS, SMALL = bytes(range(65, 91)), bytes(range(97, 123))
#: Marks that may end a sentence, a clause or a quotation, in any script.
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?:;,…。！？：；，、؟؛।\"')]}”’»›」』")
MARKS = re.compile("|".join(map(re.escape, ".!?:;,…。！？：；，、؟؛।")).encode())
SENTENCE_BREAK = re.compile(rb"(?<=[.!?])\s+")
#: Entries of a menu have at most this many words, and at least ``MENU_LINES`` follow each other.
MENU_WORDS = 4
MENU_LINES = 5
#: Unfinished lines up to this many words may be headings.
HEADING_WORDS = 10
#: Prose of this many words has at least one mark.
UNMARKED_WORDS = 40
#: Every boilerplate phrase holds one of these, so most texts skip the pattern.
BOILERPLATE_WORDS = tuple(word.encode() for word in (
    "licen", "lizen", "copyright", "©", "cookies", "javascript", "terms of", "privacy policy", "rights reserved",
    "droits r", "derechos reservados", "rechte vorbehalten", "confidentialit", "de privacidad", "datenschutz",
))
BOILERPLATE = re.compile(
    "|".join((
        # English
        "all rights reserved", "licensed under", "released under the .{0,40}licen[cs]e", "general public license",
        r"copyright (?:\(c\)|©|\d{4})", r"© ?\d{4}", "accept (?:all )?cookies", "uses cookies", "enable javascript",
        "terms of (?:use|service)", "privacy policy",
        # French
        "tous droits r(?:é|e)serv(?:é|e)s", "sous licence", "utilise des cookies", "accepter (?:tous )?les cookies",
        "activer javascript", "politique de confidentialit(?:é|e)",
        # Spanish
        "todos los derechos reservados", "bajo (?:la )?licencia", "utiliza cookies", "aceptar (?:todas )?las cookies",
        "pol(?:í|i)tica de privacidad",
        # German
        "alle rechte vorbehalten", "lizenziert unter", "verwendet cookies", "cookies akzeptieren", "javascript aktivieren",
        "datenschutzerkl(?:ä|ae)rung",
    )).encode(),
    re.IGNORECASE,
)

METRICS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " removed_share double, base_failed boolean, kept boolean"
)


def breaks_punctuation(line: bytes, words: list[bytes], symbols: bool) -> bool:
    """Whether a line has symbols after its words, shouts, repeats a word over
    and over, or runs on without any mark.  Without ``symbols`` in the text, the
    first cannot be."""
    n = len(words)
    if symbols and n >= 3 and len(ODD_ENDING.findall(line)) * 3 > n:
        return True
    if n >= 8 and sum(map(eq, words, words[1:])) * 2 > n:
        return True
    if n >= 5:
        capitals = len(line) - len(line.translate(None, CAPITALS))
        if capitals * 5 > len(line) and capitals > len(line) - len(line.translate(None, SMALL)):
            return True
    return n >= UNMARKED_WORDS and MARKS.search(line) is None


def is_boilerplate(line: bytes) -> bool:
    """Whether sentences with a boilerplate phrase make up half of a line or more."""
    if BOILERPLATE.search(line) is None:
        return False
    sentences = SENTENCE_BREAK.split(line.strip())
    return 2 * sum(len(one) for one in sentences if BOILERPLATE.search(one)) >= sum(map(len, sentences))


def starts_small(line: bytes) -> bool:
    """Whether a line starts with a small letter, as one that continues a sentence does."""
    return line.lstrip()[:4].decode("utf-8", "ignore")[:1].islower()


def unfinished_lines(lines: list[bytes], sizes: list[int]) -> set[int]:
    """Places of the lines that belong to a menu or break off.

    ``lines`` are those with words, ``sizes`` their numbers of words.  A menu is
    a run of short lines that end without a mark.  A longer line without a mark
    at its end breaks off, unless it may be a heading, the next line continues
    it, it is the last one, or half of the lines end that way, as where prose is
    wrapped at a fixed width."""
    open_ended = [at for at, line in enumerate(lines) if not line.rstrip().endswith(SENTENCE_ENDS)]
    failed, run, before = set(), 0, -2
    for at in open_ended:
        if sizes[at] <= MENU_WORDS:
            run = run + 1 if before == at - 1 else 1
            before = at
            if run >= MENU_LINES:
                failed.update(range(at - MENU_LINES + 1, at + 1))
    if 2 * len(open_ended) < len(lines):
        last = len(lines) - 1
        failed.update(at for at in open_ended if sizes[at] > HEADING_WORDS and at < last and not starts_small(lines[at + 1]))
    return failed


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an eight-word window found at least twice."""
    hashes = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), WINDOW)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(hashes, twice))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def judge(text: str | None) -> tuple[tuple, str | None]:
    """The metrics of one text (without its id) and the text without failed lines."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    word_bytes = len(raw.translate(None, ASCII_SPACE.encode()))
    n_symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    symbols = n_symbols > 0 or b"!!" in raw or any(mark in raw for mark in SEPARATORS)
    lowered = raw.lower()
    boilerplate = any(phrase in lowered for phrase in BOILERPLATE_WORDS)
    lines = [(line, line.split()) for line in raw.split(b"\n")]
    worded = [line for line, line_words in lines if line_words]
    unfinished = unfinished_lines(worded, [len(line_words) for _, line_words in lines if line_words])
    duplicates, lost, at, kept_lines = len(worded) - len(set(worded)), 0, -1, []
    for line, line_words in lines:
        if line_words:
            at += 1
            if (
                at in unfinished
                or symbols and sum(map(line_words.count, SEPARATORS)) * 5 > len(line_words)
                or breaks_punctuation(line, line_words, symbols)
                or boilerplate and is_boilerplate(line)
            ):
                lost += sum(map(len, line_words))
                continue
        kept_lines.append(line)
    repeats = repeated_words(words)
    removed = lost / word_bytes if word_bytes else 0.0
    base_failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    metrics = (
        len(words),
        len(text or "") - (len(raw) - word_bytes),
        n_symbols,
        duplicates,
        repeats,
        removed,
        base_failed,
        not base_failed and removed <= MAX_REMOVED_SHARE,
    )
    return metrics, None if text is None else b"\n".join(kept_lines).decode("utf-8", "surrogatepass")


def judge_lines(documents: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per document: its metrics, the verdict ``kept`` and, with
    ``with_text``, ``clean_text`` (the text without failed lines).

    A null text counts as having no words, so it is rejected; so is an empty
    one.  Repeated rows are judged each on their own.  Other columns are not read.
    """
    schema = METRICS + (", clean_text string" if with_text else "")

    def run(batches):
        for batch in batches:
            judged = [judge(text) for text in batch.column(1).to_pylist()]
            columns = [pa.array(column) for column in zip(*(metrics for metrics, _ in judged))]
            if judged:
                columns.insert(0, batch.column(0))
                if with_text:
                    columns.append(pa.array([clean for _, clean in judged], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [part.split()[0] for part in schema.split(",")]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def keep_clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines, with the columns they came with."""
    fields = documents.columns
    schema = documents.schema

    def run(batches):
        for batch in batches:
            texts = batch.column(fields.index("text")).to_pylist()
            judged = [judge(text) for text in texts]
            columns = dict(zip(fields, batch.columns))
            columns["text"] = pa.array([clean for _, clean in judged], pa.string())
            if "n_chars" in columns:
                lengths = [None if clean is None else len(clean) for _, clean in judged]
                columns["n_chars"] = pa.array(lengths, columns["n_chars"].type)
            kept = pa.array([metrics[-1] for metrics, _ in judged], pa.bool_())
            yield pa.RecordBatch.from_arrays(list(columns.values()), fields).filter(kept)

    return documents.mapInArrow(run, schema)


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and verdict of every document."""
    return judge_lines(read_documents(spark, data_dir))
