"""Runs, fill-in-middle and chunked BPE against plain Python versions, on small invented texts."""

import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from creditflow.llm import chunked_bpe, middle_spans, periodic_runs

SCHEMA = "doc_id long, text string, n_words string, runs int, block string, keys long, form int, ids string"
ODD = [None, "", " \n\t ", "short", "x" * 30_000, "1 " * 15_000, "ÀÉ ñandú ÀÉ\n\n\n漢字 😀", "a <|endoftext|> b  <|endoftext|>\n\nit's I'll"]


def table(spark, texts):
    """Documents with further columns whose names the operators also use; one row has no id, one comes twice."""
    rows = [(number, text, "x", 1, "y", 2, 3, None) for number, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id " * 9, "x", 1, "y", 2, 3, None)], SCHEMA)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_runs(words):
    """Every run, by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_comparison_of_all_periods():
    pick = random.Random(4)
    for _ in range(400):
        texts = []
        for _ in range(pick.randint(1, 4)):
            words = [b"%d" % pick.randint(1, pick.choice([1, 2, 4])) for _ in range(pick.randint(0, 70))]
            period = pick.randint(1, 8)
            texts.append(words + words[-period:] * pick.randint(0, 6) + words[:3])
        assert periodic_runs.runs_of(texts) == [plain_runs(text) for text in texts]


def test_periodic_runs_of_documents(spark):
    texts = [*ODD, "start " + "tick tock " * 6 + "tick stop " + "no " * 8, "one two three four five six " * 2]
    documents = table(spark, texts)
    rows = {row.doc_id: row for row in periodic_runs.collapse_runs(documents).collect()}
    assert len(rows) == len(texts) + 1 and periodic_runs.collapse_runs(documents).count() == len(texts) + 2
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert rows[number].n_words == len(words)
        if len(words) < 1000:
            assert [tuple(run) for run in rows[number].runs] == plain_runs(words)
    assert rows[5].runs[0].asDict() == {"start": 0, "length": 15_000, "period": 1} and rows[5].text == "1"
    assert rows[8].text == "start tick tock stop no"
    report = {row.doc_id: row for row in periodic_runs.run_report(documents).collect()}
    best = report[8]
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (2, 15, 8, 1, 8000)
    assert best.runs_sha256 == digest("1,13,2\n15,8,1\n") and best.collapsed_sha256 == digest(rows[8].text)
    none = report[0]
    assert (none.n_runs, none.start, none.exponent_milli, none.runs_sha256, none.collapsed_sha256) == (0, None, None, digest(""), digest(""))


def test_cuts_fall_between_units():
    pick = random.Random(5)
    for number in range(500):
        size = pick.choice([0, 3, 40, 1023, 1024, 1025, 3000])
        text = "".join(pick.choices(["a", "Bc", "é", "漢", "😀", " ", "\n", "@", "[", "{", "<S"], k=size))
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        tree = middle_spans.UnitTree(text.encode())
        assert tree.total == len(units)
        for unit in {0, len(units), pick.randint(0, len(units))}:
            before = "".join(units[:unit])
            assert tree.cut_before(unit) == (len(before.encode()), len(before))


def test_fill_in_middle_of_documents(spark):
    texts = ODD + ["holds <M> already"] + [f"Text {number}: some words, and more of them." for number in range(150)]
    rows = middle_spans.original_texts(middle_spans.fill_in_middle(table(spark, texts))).collect()
    assert len(rows) == len(texts) + 2
    forms = {}
    for row in rows:
        text = "no id " * 9 if row.doc_id is None else texts[row.doc_id] or ""
        assert row.original == text and row.n_units == len(re.findall("[A-Za-z]+|[^A-Za-z]", text))
        forms.setdefault(row.form, []).append(row.doc_id)
        if row.form == "plain":
            assert row.text == text and row.prefix_chars is None and row.middle_chars is None
        else:
            prefix, rest = text[: row.prefix_chars], text[row.prefix_chars :]
            middle, suffix = rest[: row.middle_chars], rest[row.middle_chars :]
            order = f"<P>{prefix}<S>{suffix}" if row.form == "psm" else f"<S>{suffix}<P>{prefix}"
            assert row.text == f"{order}<M>{middle}"
    assert {0, 1, 8} <= set(forms["plain"]) and len(forms["psm"]) > len(forms["spm"]) > len(ODD)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], chunked_bpe.TOKENIZER)


def test_chunks_are_shared_and_joins_exact(tokenizer_file):
    pick = random.Random(6)
    with open(tokenizer_file, encoding="utf-8") as lines:
        encoding = chunked_bpe.encoding_of(lines.read())
    passage = " ".join("".join(pick.choices("aeiourst", k=pick.randint(1, 9))) for _ in range(900)).encode()
    one, other = chunked_bpe.chunks_of(b"Before. " + passage), chunked_bpe.chunks_of(b"Quite another start. " + passage)
    assert len(set(one) & set(other)) >= len(one) - 2
    pieces = ["it", "'", "ll", "  ", "\n", " ", "word", "12", "é", "漢", "<|endo", "ftext|>", "!!", " ", "."]
    for _ in range(2000):
        chunks, parts = ["".join(pick.choices(pieces, k=pick.randint(1, 7))) for _ in range(5)], []
        for chunk in (chunk.encode() for chunk in chunks):
            first, last = chunked_bpe.agreed_places(chunk) or (len(chunk), None)
            inner = None if last is None else chunked_bpe.token_ids(encoding, chunk[first:last]).astype(chunked_bpe.id_type(encoding)).tobytes()
            parts.append((chunk[:first], inner, None if last is None else chunk[last:]))
        whole = chunked_bpe.token_ids(encoding, "".join(chunks).encode())
        assert chunked_bpe.join_chunks(encoding, parts).tolist() == whole.tolist()


def test_tokens_equal_the_tokenizer(spark, tokenizer_file):
    pick = random.Random(7)
    shared = " ".join("".join(pick.choices("aeiourst", k=pick.randint(1, 9))) for _ in range(600))
    texts = [*ODD, *[f"{number} {shared[number:]}\n{shared}" for number in range(12)]]
    documents = table(spark, texts)
    rows = chunked_bpe.decode_documents(chunked_bpe.encode_documents(documents, tokenizer_file), tokenizer_file).collect()
    assert len(rows) == len(texts) + 2
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for row in rows:
        text = "no id " * 9 if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids and row.text == text


def test_empty_tables(spark, tokenizer_file):
    none = spark.createDataFrame([], SCHEMA)
    assert periodic_runs.run_report(none).count() == 0
    assert middle_spans.original_texts(middle_spans.fill_in_middle(none)).count() == 0
    assert chunked_bpe.decode_documents(chunked_bpe.encode_documents(none, tokenizer_file), tokenizer_file).count() == 0
