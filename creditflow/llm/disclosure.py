"""Find personal data, and terms that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern.  Terms
that stand beside the same address or number in several different contexts and
hardly anywhere else in the corpus tell a reader who is meant even after the
number is gone.  How strongly a term ``t`` reveals an entity ``e`` is the
information ``log2(P(e | t) / P(e))`` its presence gives; terms above a
threshold are generalised, the strongest removed.  All work is done by Spark's
own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.common import hinted, read_documents, stored

#: Kind, pattern, a text that every match holds, and the condition a match must
#: meet.  Look-behinds and possessive quantifiers keep the search linear on long
#: runs; they match what the plain patterns match.
KINDS = [
    (
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "true",
    ),
    (
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        r"match rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])([.]0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'",
    ),
    (
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "",
        "length(digits) between 13 and 19 and aggregate(sequence(1, length(digits)), 0, (sum, i) -> sum"
        " + if(i % 2 = 1, int(substr(digits, -i, 1)), int(substr('0246813579', 1 + int(substr(digits, -i, 1)), 1)))) % 10 = 0",
    ),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", "length(digits) between 9 and 15"),
]
BASE_KINDS = [kind for kind, *_ in KINDS]
CONTEXT_CHARACTERS = 60
TERM = r"[\p{L}\p{N}][\p{L}\p{N}'_-]+"
#: A term must stand beside an entity in so many different contexts.
MIN_CONTEXTS = 3
GENERALISE_SHARE, REMOVE_SHARE = 0.5, 0.9
MIN_BITS = 8.0


def found(text: str, pattern: Column) -> Column:
    """Lengths of the gaps before each match, and the matches."""
    return F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
    )


def located(pieces: DataFrame, *keys: str) -> DataFrame:
    """Turn exploded pieces (``place, gap, match``) into ``start`` and ``end`` (exclusive)."""
    before = Window.partitionBy(*keys).orderBy("place")
    return (
        pieces.withColumn("end", F.sum(F.col("gap") + F.coalesce(F.char_length("match"), F.lit(0))).over(before).cast("long"))
        .where("match is not null")
        .withColumn("start", F.col("end") - F.char_length("match"))
    )


def base_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, kind_no, kind, start, end, match`` of all valid matches."""
    searched = [
        F.struct(
            F.lit(number).alias("kind_no"),
            F.lit(kind).alias("kind"),
            F.when(F.contains("text", F.lit(held)) & F.regexp_like("text", F.lit(pattern)), found("text", F.lit(pattern))).alias("found"),
        )
        for number, (kind, pattern, held, _) in enumerate(KINDS)
    ]
    pieces = (
        documents.select("doc_id", F.explode(F.array(*searched)).alias("s"))
        .where("s.found is not null")
        .select("doc_id", "s.kind_no", "s.kind", F.posexplode("s.found").alias("place", "piece"))
        .select("doc_id", "kind_no", "kind", "place", "piece.gap", "piece.match")
    )
    valid = " or ".join(f"(kind = '{kind}' and {condition})" for kind, _, _, condition in KINDS)
    return (
        located(pieces, "doc_id", "kind_no")
        .withColumn("digits", F.regexp_replace("match", "[^0-9]", ""))
        .where(valid)
        .select("doc_id", "kind_no", "kind", "start", "end", "match")
    )


def terms_of(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def revealing_terms(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``term, action``: terms whose presence reveals a protected entity.

    All shares are shares of distinct texts, so copies of a text change nothing.
    """
    firsts = stored(documents.groupBy(F.md5("text").alias("digest")).agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "distinct-texts")
    documents = documents.join(hinted(firsts), "doc_id", "left_semi")
    part = lambda start, length: F.substring("text", start, length)
    beside = (
        documents.select("doc_id", "text").join(hinted(spans), "doc_id")
        .select(
            "doc_id",
            "text",
            F.concat_ws(":", "kind", F.lower("match")).alias("entity"),
            F.concat_ws(
                " \n ",
                part(F.greatest(F.col("start") - CONTEXT_CHARACTERS + 1, F.lit(1)), F.least("start", F.lit(CONTEXT_CHARACTERS))),
                part(F.col("end") + 1, F.lit(CONTEXT_CHARACTERS)),
            ).alias("context"),
        )
        # Words cut off at the edge of a context are no terms of the text.
        .select("doc_id", "entity", F.xxhash64("context").alias("context"), F.array_intersect(terms_of("context"), terms_of("text")).alias("terms"))
    )
    beside = stored(beside, "entity-contexts")
    shared = beside.select("doc_id", "entity", "context", F.explode("terms").alias("term"))
    together = (
        shared.groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("doc_id").alias("together"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
    )
    nearby = shared.groupBy("term").agg(F.count_distinct("doc_id").alias("nearby"))
    entities = beside.groupBy("entity").agg(F.count_distinct("doc_id").alias("holding"))
    total = firsts.agg(F.count(F.lit(1)).alias("texts"))
    reveals = lambda share: (share >= GENERALISE_SHARE) & (F.log2(share * F.col("texts") / F.col("holding")) >= MIN_BITS)
    # A term is in at least the texts that hold it beside any entity, so no share is larger than this one.
    possible = together.join(nearby, "term").join(entities, "entity").join(F.broadcast(total), F.lit(True)).where(reveals(F.col("together") / F.col("nearby")))
    possible = stored(possible, "entity-terms")
    candidates = hinted(stored(possible.select("term").distinct(), "candidate-terms"))
    tokens = documents.select(F.explode(terms_of("text")).alias("term"))
    everywhere = tokens.join(candidates, "term").groupBy("term").agg(F.count(F.lit(1)).alias("everywhere"))
    share = F.col("together") / F.col("everywhere")
    return (
        possible.join(everywhere, "term").where(reveals(share))
        .groupBy("term").agg(F.when(F.max(share) >= REMOVE_SHARE, "remove").otherwise("generalise").alias("action"))
    )


def term_spans(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Where documents hold revealing terms, in the shape of ``base_spans``."""
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}'_-])\Q"), F.col("term"), F.lit(r"\E(?![\p{L}\p{N}'_-])"))
    pieces = (
        documents.select("doc_id", "text", F.explode(terms_of("text")).alias("term")).join(hinted(terms), "term")
        .select("doc_id", "term", "action", F.posexplode(found("text", pattern)).alias("place", "piece"))
        .select("doc_id", "term", "action", "place", "piece.gap", "piece.match")
    )
    kind_no = F.when(F.col("action") == "remove", len(KINDS)).otherwise(len(KINDS) + 1)
    return located(pieces, "doc_id", "term").select("doc_id", kind_no.alias("kind_no"), F.col("action").alias("kind"), "start", "end", "match")


def find_disclosures(documents: DataFrame) -> DataFrame:
    """All spans to protect: ``doc_id, kind_no, kind, start, end, match``.

    Offsets count code points, ends are exclusive.  Kinds are those of
    ``KINDS``, then ``remove`` and ``generalise`` for revealing terms.  Null and
    empty texts have no spans; repeated rows count once.
    """
    documents = documents.select("doc_id", "text").where("text is not null and doc_id is not null").dropDuplicates(["doc_id"])
    base = stored(base_spans(documents), "personal-data")
    terms = stored(revealing_terms(documents, base), "revealing-terms")
    return base.unionByName(term_spans(documents, terms))


def merged(spans: DataFrame) -> DataFrame:
    """Join overlapping spans to one that covers them all, of the first kind among theirs."""
    ordered = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("apart", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "kind_no").alias("kind"))
    )


def sanitise(documents: DataFrame) -> DataFrame:
    """``doc_id, clean_text`` for each document with something to protect: spans
    give way to their kind in brackets, removed terms to nothing."""
    spans = merged(find_disclosures(documents)).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    replaced = """
    aggregate(spans, named_struct('at', 0L, 'parts', cast(array() as array<string>)),
      (done, s) -> named_struct(
        'at', s.end,
        'parts', concat(done.parts, array(substr(text, int(done.at) + 1, int(s.start - done.at)), if(s.kind = 'remove', '', concat('[', s.kind, ']'))))),
      done -> concat(array_join(done.parts, ''), substr(text, int(done.at) + 1)))
    """
    return documents.select("doc_id", "text").join(spans, "doc_id").select("doc_id", F.expr(replaced).alias("clean_text"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: matches by kind, a digest of their places, and all spans."""
    documents = read_documents(spark, data_dir)
    spans = find_disclosures(documents)
    ordered = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    per_document = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("kind_no", "start", "end", "kind"))).alias("all"),
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in BASE_KINDS],
    )
    base = ordered.format(f"filter(all, s -> s.kind_no < {len(KINDS)})")
    return documents.select("doc_id").join(per_document, "doc_id", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.coalesce(F.expr(base), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(F.expr(ordered.format("all")), F.lit("")).alias("spans"),
    )
