"""Find benchmark text inside documents with a positional inverted index.

Each benchmark item is cut into windows of ten consecutive words.  The index
stores where documents hold the two rarest terms of each window, rare meaning
infrequent in the documents themselves.  Shifting both posting lists by the
terms' places in the window and intersecting them leaves few possible starts,
which are then compared with the text word by word.  A window also matches by
proximity: all its words in order, with a few others in between.  All work is
done by Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.common import hinted, read_documents, stored

WINDOW_WORDS = 10
#: Words that may stand between those of a window in a proximity match.
SLACK_WORDS = 2
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> Column:
    """Lower-cased (A-Z only) words of a text column; none for null."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``item_id, terms``: the windows of each item; an item shorter than a window is one."""
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    return (
        benchmark.select("item_id", words_of("text").alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, window_words).alias("terms"))
        .distinct()
    )


def token_postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, position, term`` wherever a document holds one of the terms."""
    tokens = documents.select("doc_id", F.posexplode(words_of("text")).alias("position", "term"))
    return tokens.join(hinted(terms), "term")


def rarest_terms(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each phrase with its two terms that documents hold least often, and their places in it."""
    vocabulary = stored(phrases.select(F.explode("terms").alias("term")).distinct(), "benchmark-terms")
    counted = stored(token_postings(documents, vocabulary).groupBy("term").count(), "term-counts")
    by_count = Window.partitionBy("terms").orderBy("count", "place")
    return (
        phrases.select("terms", F.posexplode("terms").alias("place", "term"))
        .join(hinted(counted), "term")
        .withColumn("rank", F.row_number().over(by_count))
        .groupBy("terms")
        .agg(
            F.count(F.lit(1)).alias("found"),
            *[
                F.max(F.when(F.col("rank") == F.least(F.lit(rank), F.size("terms")), F.col(name))).alias(f"{name}_{rank}")
                for rank in (1, 2)
                for name in ("term", "place")
            ],
        )
        .where("found = size(terms)")
        .drop("found")
    )


def possible_starts(documents: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """``doc_id, start, place, terms`` where both rarest terms of a phrase stand
    in their places, or up to ``slack`` words further apart.

    ``start`` is where the phrase begins if no other word precedes its rarest
    term, and ``place`` is that term's place in it.  Phrases with a term that no
    document holds have no match and cost nothing.
    """
    anchored = stored(rarest_terms(documents, phrases), "rarest-terms")
    anchors = anchored.select(F.explode(F.array("term_1", "term_2")).alias("term")).distinct()
    postings = stored(token_postings(documents, stored(anchors, "anchors")), "postings")
    first = postings.withColumnsRenamed({"term": "term_1", "position": "at"}).join(hinted(anchored), "term_1")
    # Words in between move the second term away from the first.
    nearest = F.col("at") - F.col("place_1") + F.col("place_2")
    lowest = F.when(F.col("place_2") < F.col("place_1"), nearest - slack).otherwise(nearest)
    # Any stretch of slack + 1 positions lies in two blocks of that length at most.
    block = lambda position: F.floor(position / F.lit(slack + 1))
    blocks = F.explode(F.array_distinct(F.array(block(lowest), block(lowest + slack)))) if slack else lowest
    expected = first.select(
        "doc_id", (F.col("at") - F.col("place_1")).alias("start"), F.col("place_1").alias("place"), "terms",
        F.col("term_2").alias("term"), lowest.alias("lowest"), blocks.alias("block"),
    )
    seconds = postings.withColumn("block", block(F.col("position")) if slack else F.col("position"))
    return (
        expected.where("start >= 0").join(seconds, ["doc_id", "term", "block"])
        .where(F.col("position").between(F.col("lowest"), F.col("lowest") + slack))
        .select("doc_id", "start", "place", "terms").distinct()
    )


def within(slack: int) -> str:
    """SQL: whether ``words`` hold all terms of a possible match ``p``, in order,
    with at most ``slack`` other words between the first and the last.

    From the rarest term, the nearest next term is taken in both directions, so
    no shorter stretch around it holds them all."""
    anchor = "p.start + p.place"
    last = f"""aggregate(slice(p.terms, p.place + 2, size(p.terms)), {anchor},
      (at, term) -> int(at + nullif(array_position(slice(words, at + 2, {slack + 1}), term), 0)))"""
    first = f"""aggregate(reverse(slice(p.terms, 1, p.place)), {anchor},
      (at, term) -> int(at - nullif(array_position(reverse(slice(words, greatest(at - {slack}, 1), least({slack + 1}, at))), term), 0)))"""
    return f"coalesce({last} - {first} < size(p.terms) + {slack}, false)"


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Per document: its words, the words inside any benchmark window, and the items found.

    ``doc_id, n_words, n_hit, items, near_items``, both lists being item ids as
    sorted strings.  ``near_items`` are those of which the document holds a window
    only with other words in between, ``slack`` at most.  Null texts have no
    words and items without words match nothing.  An item without an id counts
    in ``n_hit`` but is in no list.  A document without an id has no match.
    ``doc_id`` is taken as unique; repeated rows each get the result.
    """
    documents = documents.select("doc_id", "text")
    windows = stored(benchmark_windows(benchmark, window_words), "benchmark-windows")
    phrases = stored(windows.select("terms").distinct(), "benchmark-phrases")
    starts = (
        possible_starts(documents, phrases, slack)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "place", "terms")).alias("possible"))
    )
    exact = "slice(words, p.start + 1, size(p.terms)) = p.terms"
    near = f"array_distinct(filter(possible, p -> not {exact} and {within(slack)}).terms)" if slack else "cast(null as array<array<string>>)"
    places = "flatten(transform(matches, m -> sequence(m.start, m.start + size(m.terms) - 1)))"
    found = stored(
        documents.join(starts, "doc_id", "left")
        .select("doc_id", "possible", words_of("text").alias("words"))
        .withColumn("matches", F.expr(f"if(possible is null, null, filter(possible, p -> {exact}))"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.expr(f"if(matches is null, 0L, bigint(size(array_distinct({places}))))").alias("n_hit"),
            F.expr("array_distinct(matches.terms)").alias("phrases"),
            F.expr(near).alias("near_phrases"),
        ),
        "phrase-matches",
    )
    held = found.select("doc_id", F.explode("phrases").alias("terms"), F.lit(True).alias("exact"))
    if slack:
        held = held.unionByName(found.select("doc_id", F.explode("near_phrases").alias("terms"), F.lit(False).alias("exact")))
    ids = lambda exact: F.collect_set(F.when(F.col("exact") == exact, F.col("item_id").cast("string")))
    items = held.join(hinted(windows), "terms").groupBy("doc_id").agg(ids(True).alias("items"), ids(False).alias("near"))
    listed = lambda name: F.coalesce(F.sort_array(name), F.expr("cast(array() as array<string>)"))
    return found.join(items, "doc_id", "left").select(
        "doc_id", "n_words", "n_hit", listed("items").alias("items"), listed(F.array_except("near", "items")).alias("near_items")
    )


def drop_benchmark_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window."""
    found = benchmark_matches(documents, benchmark).where("n_hit > 0").select("doc_id")
    return documents.join(found, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in documents.columns])


def benchmark_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, word by word and with a few words in between."""
    found = benchmark_matches(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"), slack=SLACK_WORDS)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )
