"""The document operators against plain Python versions, on small invented texts."""

import collections
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditflow.llm import (
    backoff_scores,
    components,
    disclosure,
    jaccard_join,
    language_id,
    line_index,
    line_quality,
    phrase_index,
    quality_model,
    source_mix,
    token_rollup,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, size string, term string"


def prose(seed: int, words: int, letters: str = "aeioutrnsl") -> str:
    """Made-up prose."""
    pick = random.Random(seed)
    out = ["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(words)]
    return "\n".join(" ".join(out[at : at + 12]).capitalize() + "." for at in range(0, words, 12))


def table(spark, texts, sources=None):
    """Documents with further columns whose names the operators also use."""
    rows = [
        (number, text, "xx", sources[number] if sources else "s", None if text is None else len(text), "x", None, "y")
        for number, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "short", "Three short words", "x" * 60_000, "1 " * 15_000, "ÀÉ ñandú ÀÉ\n\n\nñandú"]


@pytest.fixture(scope="module")
def texts():
    base = [prose(seed, 80) for seed in range(12)]
    near = [base[0].replace("a", "A"), base[0] + " one more", base[1] + "\n" + prose(99, 12), base[2], base[2]]
    return ODD + base + near + [base[3] + "\n" + base[4]]


def test_line_metrics(spark, texts):
    stutter = "again " * 40
    noisy = "\n".join(["home | news | about | help", "GET### it%%% now*** while$$$ you### can&&&", "All rights reserved."] * 6)
    rows = {r.doc_id: r for r in line_quality.judge_lines(table(spark, texts + [stutter, noisy]), with_text=True).collect()}
    for number, text in enumerate(texts + [stutter, noisy]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(tuple(words[at : at + 8]) for at in range(len(words) - 7))
        inside = {at + i for at in range(len(words) - 7) if windows[tuple(words[at : at + 8])] > 1 for i in range(8)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        row = rows[number]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    assert rows[8].kept and rows[8].clean_text == texts[8]
    assert not rows[len(texts)].kept and not rows[len(texts) + 1].kept
    assert rows[len(texts) + 1].removed_share == 1 and rows[0].clean_text is None


PROSE = {
    "en": "The river rose in the night, and by morning the lower road was gone. Nobody had seen water so high since the old bridge fell.",
    "fr": "La rivière a monté pendant la nuit, et au matin la route basse avait disparu. Personne n'avait vu l'eau si haute depuis des années.",
    "es": "El río creció durante la noche, y por la mañana el camino bajo había desaparecido. Nadie había visto el agua tan alta en muchos años.",
    "de": "Der Fluss stieg in der Nacht, und am Morgen war die untere Straße verschwunden. Niemand hatte das Wasser je so hoch gesehen.",
}


@pytest.mark.parametrize("language", PROSE)
def test_prose_keeps_its_lines(language):
    prose = PROSE[language]
    wrapped = "\n".join(re.findall(r".{1,38}(?:\s|$)", prose))
    headed = f"{prose[:20].title()}\n\n{prose}\nAll ends here.\nA text may be cut off in the middle of its very last line, as"
    for text in (prose, headed, wrapped, wrapped.replace("\n", " \n\n"), prose.replace(".", "。")):
        metrics, clean = line_quality.judge(text)
        assert clean == text and metrics[-1] and metrics[5] == 0


MENU = "Home News About Contact Login Register Shop Cart Help Imprint Jobs Press Blog Events Maps Photos Videos Forum Terms Search Archive Top"


@pytest.mark.parametrize(
    "failing",
    [
        MENU.replace(" ", "\n"),
        "Home | News | About | Contact",
        "BUY THIS WATCH NOW AND SAVE big",
        "cheap " * 9,
        " ".join(f"keyword{number}" for number in range(50)),
        "The committee then went on to discuss the new plans for the harbour and",
        "© 2019 Example Press.",
        "Nous utilisons des traceurs. Ce site utilise des cookies pour mesurer son audience.",
        "Todos los derechos reservados",
        "Lesen Sie unsere Datenschutzerklärung.",
        "This file is licensed under the terms that follow, " + "and under no others, " * 40 + "as agreed.",
    ],
)
def test_each_rule_removes_its_lines(failing):
    before, after = PROSE["en"], "Nobody was hurt, but it took until the spring to build a new road."
    metrics, clean = line_quality.judge("\n".join([before, failing, after]))
    assert clean == f"{before}\n{after}"
    assert metrics[5] > 0


def test_a_menu_alone_is_rejected():
    metrics, clean = line_quality.judge(MENU.replace(" ", "\n"))
    assert not metrics[6] and not metrics[7] and clean == ""


def test_a_phrase_inside_a_long_paragraph_stays():
    text = f"{PROSE['en']} The privacy policy was drawn up in haste. {PROSE['en'][::-1]}"
    assert line_quality.judge(text)[1] == text


def test_rejected_documents_go_and_columns_stay(spark, texts):
    documents = table(spark, texts)
    kept = line_quality.keep_clean_documents(documents)
    assert kept.schema == documents.schema
    assert {r.doc_id for r in kept.collect()} == set(range(len(ODD), len(texts)))


@pytest.mark.parametrize("n", [1, 2, 3, 5, 40, 3000])
def test_perfect_hash_gives_each_key_its_slot(n):
    import numpy as np

    keys = np.random.default_rng(n).integers(-(2**63), 2**63 - 1, (2, n), dtype=np.int64)
    assert sorted(line_index.place_keys(*keys)[2]) == list(range(n))


def test_repeated_lines_stay_in_the_first_document_only(spark, texts):
    texts = texts + ["  " + texts[8].upper() + "\nown line of text", "dup line here\ndup line here", "dup line here"]
    owner = {}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    for number, text in enumerate(texts):
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), number)
    long = lambda line: len(line.strip(" \t\n\x0b\x0c\r")) >= 10
    kept = {r.doc_id: r.text for r in line_index.drop_repeated_lines(table(spark, texts)).collect()}
    for number, text in enumerate(texts):
        lines = [line for line in (text or "").split("\n") if not long(line) or owner[key(line)] == number]
        assert kept[number] == (None if text is None else "\n".join(lines))


def plain_groups(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if one == high else one for one in group]
    return {(number, len(one), group[number]) for number, one in enumerate(sets)}


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 150])
def test_near_copies_are_grouped_exactly(spark, texts, block):
    """Also when a region is dealt over many blocks."""
    words = prose(5, 60).split()
    chain = [" ".join(words[:at] + ["new"] + words[at:]) for at in range(0, 60, 6)] + [" ".join(words[at:]) for at in range(0, 30, 5)]
    passage = prose(77, 50)
    sharing = [prose(seed, 30) + "\n" + passage for seed in range(200, 212)]
    texts = texts + chain + sharing
    found = jaccard_join.group_near_copies(table(spark, texts), block_shingles=block)
    assert {tuple(r) for r in found.collect()} == plain_groups(texts)


def test_a_large_region_takes_two_rounds(spark, monkeypatch):
    """Pages of one template, most of them too different to link, in blocks that hold a few each."""
    template, pick = prose(300, 60).split(), random.Random(8)
    own = [[f"w{page}x{at}" for at in range(pick.choice([8, 14, 20]))] for page in range(40)]
    pages = [" ".join(template + words) for words in own] + [" ".join(template + own[7][:-1]), " ".join(template + own[30][2:])]
    rounds, compare = [], jaccard_join.compare_blocks
    monkeypatch.setattr(jaccard_join, "compare_blocks", lambda *given: rounds.append(1) or compare(*given))
    found = jaccard_join.group_near_copies(table(spark, pages), block_shingles=300)
    assert {tuple(r) for r in found.collect()} == plain_groups(pages)
    assert len(rounds) == 2


def test_region_join_is_exact_where_cells_overlap():
    import numpy as np

    pick = random.Random(3)
    common = list(range(60))
    sets = [np.array(sorted(pick.sample(common, 40) + pick.sample(range(100, 130), 8))) for _ in range(60)]
    sets += [np.array(sorted(set(one.tolist()) - {one[0]} | {900 + at})) for at, one in enumerate(sets)]
    region = jaccard_join.Region(np.arange(len(sets)), sets, 75)
    region.join(np.arange(len(sets)))
    linked = lambda a, b: 100 * len(set(a) & set(b)) >= 75 * len(set(a) | set(b))
    for a in range(len(sets)):
        for b in range(a):
            if linked(sets[a].tolist(), sets[b].tolist()):
                assert region.component[a] == region.component[b]
    assert all(linked(sets[a].tolist(), sets[b].tolist()) for a, b in region.links)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {n: 1 for n in range(1, 41)} | {100: 100, 101: 100}


def test_benchmark_windows_are_found_word_by_word(spark, texts):
    items = [(1, texts[9][:120]), (20, "short"), (3, None), (4, "..."), (5, "no such words anywhere zzz"), (6, texts[9][:120])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    found = {r.doc_id: r for r in phrase_index.benchmark_matches(table(spark, texts), benchmark).collect()}
    for number, text in enumerate(texts):
        own, hit, ids = words(text), set(), set()
        for item, phrase in items:
            one = words(phrase)
            for start in range(max(len(one) - 9, 1) if one else 0):
                window = one[start : start + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item))
        row = found[number]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(ids))
    assert found[9].n_hit > 10 and found[3].n_hit == 1


@pytest.mark.parametrize("slack", [1, 2, 4])
def test_proximity_matches_allow_words_between(spark, slack):
    pick = random.Random(slack)
    phrases = {str(n): [pick.choice("abcdefgh") + pick.choice("xy") for _ in range(5)] for n in range(8)}
    texts = [None, "", *[" ".join(phrase) for phrase in phrases.values()]]
    for _ in range(60):
        words = list(phrases[pick.choice(list(phrases))])
        for _ in range(pick.randint(1, 6)):
            words.insert(pick.randint(0, len(words)), pick.choice(["other", *words]))
        texts.append(" ".join(words))
    benchmark = spark.createDataFrame([(item, " ".join(phrase)) for item, phrase in phrases.items()], "item_id string, text string")
    found = {r.doc_id: r for r in phrase_index.benchmark_matches(table(spark, texts), benchmark, slack=slack).collect()}

    def in_order(phrase, words):
        rest = iter(words)
        return all(term in rest for term in phrase)

    near_ones = 0
    for number, text in enumerate(texts):
        words = (text or "").split()
        holds = lambda phrase, size: any(in_order(phrase, words[at : at + size]) for at in range(len(words)))
        exact = {item for item, phrase in phrases.items() if holds(phrase, len(phrase))}
        near = {item for item, phrase in phrases.items() if holds(phrase, len(phrase) + slack)} - exact
        assert (found[number]["items"], found[number].near_items) == (sorted(exact), sorted(near))
        near_ones += len(near)
    assert near_ones


def test_mix_meets_targets(spark):
    sizes = [random.Random(n).choice([3, 40, 90, 300, 1000]) for n in range(400)]
    texts = [None, ""] + ["w " * size for size in sizes]
    sources = ["a", None] + [("a", "a", "a", "a", "a", "b", "c", None)[n % 8] for n in range(400)]
    rows = source_mix.mix_sources(table(spark, texts, sources)).collect()
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for row in rows:
        source = sources[row.doc_id]
        taken[source] += row.copies * row.size
        size[source] += row.size
        target[source] = row.target
        assert 0 <= row.copies <= 2 and row.size == len((texts[row.doc_id] or "").split())
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    for source in target:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 0.02 * target[source] + 3
    again = source_mix.mix_sources(table(spark, texts, sources).repartition(3)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_language_of_held_out_texts(spark):
    texts = [prose(n, 30, "aeioutrnsl" if n % 2 else "äöüzkwchpf") for n in range(80)] + [None, "12 34", ""]
    documents = table(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 2 = 1, 'one', 'two') as lang", "term")
    langs, model = language_id.learn_languages(documents.where("doc_id < 40"))
    rows = {r.doc_id: r for r in language_id.predict_languages(documents, langs, model).collect()}
    assert all(rows[n].lang_pred == ("one" if n % 2 else "two") for n in range(40, 80))
    assert all((rows[n].lang_pred, rows[n].score) == ("und", 0) for n in (80, 81, 82))
    langs, model = language_id.learn_languages(documents.where("false"))
    assert {r.lang_pred for r in language_id.predict_languages(documents, langs, model).collect()} == {"und"}


def test_factorisation_machine(spark):
    import numpy as np

    machine = quality_model.Machine()
    row = quality_model.features("some words and some more", 24)
    x = quality_model.values([row])
    pairs = sum(
        x[a] * x[b] * machine.vectors[row[a]] @ machine.vectors[row[b]] for a in range(len(row)) for b in range(a)
    )
    assert math.isclose(machine.score([row])[0], 1 / (1 + math.exp(-pairs)), rel_tol=1e-9)
    texts = [prose(n, 60) if n % 3 else prose(n, 60).upper().replace(" ", "!! ") for n in range(240)] + ODD
    documents = table(spark, texts)
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(160)] + [(161, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score_quality(documents, quality_model.fit_quality(documents, labels)).collect()}
    assert sum((scores[n] >= 0.3) == (n % 3 > 0) for n in range(160, 240)) >= 76
    assert len(scores) == len(texts) and all(0 <= score <= 1 and not np.isnan(score) for score in scores.values())


def test_personal_data_places(spark):
    """All addresses and numbers are made up."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    texts = ODD + [
        "ñ a.b@c.example.org_d@e.example x@y, @z.example, a@b@c.example",
        "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 001.2.3.4 1.2.3 9.9.9.9.",
        "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 79927398713 4111111111111111",
        "+1 (555) 010-0199 and +49.30.1234567. +1 2 +12",
    ]
    spans = collections.defaultdict(set)
    for row in disclosure.find_disclosures(table(spark, texts)).collect():
        spans[row.doc_id].add((row.kind, row.start, row.end))

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        doubled = sum(int(d) if at % 2 == 0 else sum(divmod(2 * int(d), 10)) for at, d in enumerate(reversed(digits)))
        return {
            "email": True,
            "ip": kind == "ip" and all(int(part) <= 255 for part in match.split(".")),
            "card": 13 <= len(digits) <= 19 and doubled % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    for number, text in enumerate(texts):
        if number == 5:
            text = ""  # one long word; the plain pattern takes too long
        expected = {(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, text or "") if valid(kind, m[0])}
        assert spans[number] == expected


def test_revealing_terms_are_removed(spark):
    """The person is made up."""
    texts = [f"{prose(n, 9)} Quentinius {prose(n + 50, 2)} mail q@example.org {prose(n + 90, 9)}" for n in range(6)]
    texts += [prose(n, 40) for n in range(300, 4000)] + ["we met quentinius"]
    clean = {r.doc_id: r.clean_text for r in disclosure.sanitise(table(spark, texts)).collect()}
    assert set(clean) == {*range(6), len(texts) - 1}
    assert all("uentinius" not in text and "q@" not in text for text in clean.values())
    assert "[email]" in clean[0]


def test_overlapping_spans_are_covered_whole(spark):
    """The person, the addresses and the number are made up."""
    texts = [f"{prose(n, 9)} Quentinius {prose(n + 50, 2)} mail q@example.org {prose(n + 90, 9)}" for n in range(6)]
    texts += [prose(n, 40) for n in range(300, 4000)]
    texts += ["write to quentinius.smith@mail.example now", "call +49 30 1234567@mail.example now"]
    clean = {r.doc_id: r.clean_text for r in disclosure.sanitise(table(spark, texts)).collect()}
    assert [clean[len(texts) - 2], clean[len(texts) - 1]] == ["write to [email] now", "call [email] now"]


def test_copies_do_not_hide_revealing_terms(spark):
    """The person is made up."""
    texts = [f"{prose(n, 9)} Quentinius {prose(n + 50, 2)} mail q@example.org {prose(n + 90, 9)}" for n in range(5)]
    texts += [texts[0]] * 1000 + [prose(n, 40) for n in range(300, 4000)]
    found = disclosure.find_disclosures(table(spark, texts)).where("kind = 'remove' and lower(match) = 'quentinius'")
    assert {r.doc_id for r in found.collect()} == set(range(1005))


@pytest.mark.parametrize("frequent_words", [0, 60, 500_000])
def test_backoff_scores(spark, texts, frequent_words):
    """Every word has its own count, however it reaches the texts."""
    rows = {r.doc_id: r for r in backoff_scores.score_by_backoff(table(spark, texts), frequent_words, 100).collect()}
    words = [(text or "").encode().lower().split() for text in texts]
    count, total = collections.Counter(word for one in words for word in one), sum(map(len, words))
    pairs = [collections.Counter(zip(one, one[1:])) for one in words]
    everywhere = sum(pairs, collections.Counter())
    for number, one in enumerate(words):
        score = 0.0
        for at, word in enumerate(one):
            pair = (one[at - 1], word)
            other = everywhere[pair] - pairs[number][pair] if at else 0
            score += math.log(other / count[pair[0]] if other else count[word] / total * (0.4 if at else 1))
        assert rows[number].n_words == len(one)
        if one:
            assert math.isclose(rows[number].score, score / len(one), abs_tol=1e-5)
        else:
            assert rows[number].score is None


def test_token_totals_follow_changes(spark, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], token_rollup.TOKENIZER)
    schema = "kind string, source string, lang string, text string, old_source string, old_lang string, old_text string"
    insert = [("insert", source, "en", text, None, None, None) for source, text in (("a", "one two"), ("a", None), (None, ""), ("b", "some text"))]
    later = [("delete", None, None, None, "b", "en", "some text"), ("revise", "b", "en", "one two", "a", "en", "one two"), ("other", "a", "en", "x", None, None, None)]
    store = scratch + "/store"
    for rows, batch in ((insert, "1"), (later, "2"), (later, "2")):
        token_rollup.commit_batch(token_rollup.signed_counts(spark.createDataFrame(rows, schema), ranks), store, batch)
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollup.totals(spark, store).collect()}
    assert found == {("a", "en"): (1, 0), (None, "en"): (1, 0), ("b", "en"): (1, 2)}
    # An attempt that died before its note was written, under the smallest of all names.
    half = spark.read.parquet(f"{store}/sums").limit(1).withColumns({"batch": F.lit("2"), "attempt": F.lit("0")})
    half.write.mode("append").parquet(f"{store}/sums")
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollup.totals(spark, store).collect()} == found


def test_totals_of_long_and_repeated_texts(spark):
    texts = [*ODD, ODD[6], ODD[6]]
    inserts = table(spark, texts).select("source", "lang", "text", F.lit("insert").alias("kind")).withColumns(
        {name: F.lit(None).cast("string") for name in ("old_source", "old_lang", "old_text")}
    )
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = sum(len(tokenizer.encode(text or "").ids) for text in texts)
    assert [(r.documents, r.tokens) for r in token_rollup.totals_after([("all", inserts)]).collect()] == [(len(texts), tokens)]
    assert token_rollup.totals_after([("none", inserts.limit(0))]).count() == 0


def test_empty_tables(spark):
    empty = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        line_quality.judge_lines(empty), line_quality.keep_clean_documents(empty), line_index.drop_repeated_lines(empty),
        jaccard_join.group_near_copies(empty), phrase_index.benchmark_matches(empty, benchmark), source_mix.mix_sources(empty),
        disclosure.find_disclosures(empty), backoff_scores.score_by_backoff(empty),
        language_id.predict_languages(empty, *language_id.learn_languages(empty)),
        quality_model.score_quality(empty, quality_model.fit_quality(empty, spark.createDataFrame([], "doc_id long, quality int"))),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_pipeline_keeps_clean_documents(spark, scratch, texts):
    import corpus_pipeline

    pipeline_texts = texts + ["home | news | about | help " * 9]
    table(spark, pipeline_texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, texts[10][:150])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = corpus_pipeline.read_documents(spark, scratch)
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "test")
        counts.append(docs.select("doc_id").distinct().count())
        assert docs.columns == table(spark, []).columns
    assert counts[0] == len(texts) - len(ODD) and counts[3] < counts[2] < counts[1] + 1
