"""Mix sources to target sizes by entropy balancing.

Every document has a prior rate between 0 and ``MOST_COPIES`` copies.  Among
all rates that give each source its target number of words, entropy balancing
takes those closest to the priors: the odds of each prior, multiplied by one
factor ``exp(tilt)`` per source.  The tilts solve a convex problem that
Newton's method works out for all sources at once, from sums over groups of
documents.  Rates then become whole copies so that rounding errors of large
documents are made good by smaller ones.  All work is done by Spark's own
operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.common import read_documents, stored

TOTAL_SHARE = 1.5
MOST_COPIES = 2
WEIGHTS = (3, 1, 2)
#: Texts under this many words start at a lower rate: they give a model less context.
SHORT_WORDS = 50
SHORT_PRIOR, PRIOR = 0.6, 0.75
#: Sizes of 64 words and more are grouped into classes 2 % wide.
CLASSES_PER_OCTAVE = 32
RANK_BUCKETS = 1024
NEWTON_STEPS = 60
TOLERANCE = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_no, source_size, target``.

    Sources share ``TOTAL_SHARE`` of all words by weight, in turn of their
    names.  Those whose share exceeds ``MOST_COPIES`` times their size stop
    there; sorted by size over weight, they come first, so running sums find
    them without iterating.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.expr(f"int((source_no - 1) % {len(WEIGHTS)} + 1)"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        per_source.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("most", (MOST_COPIES * F.col("source_size")).cast("double"))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("total", TOTAL_SHARE * F.sum("source_size").over(everything))
        .withColumn("before", F.sum("most").over(by_room) - F.col("most"))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight"))
        .withColumn("full", (F.col("total") - F.col("before")) / F.col("weight_left") >= F.col("room"))
        .withColumn("full_words", F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0)))
        .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
        .select(
            "source",
            "source_no",
            "source_size",
            F.when(F.col("full"), F.col("most"))
            .otherwise((F.col("total") - F.col("full_words")) * F.col("weight") / F.col("open_weight"))
            .alias("target"),
        )
    )


def balance(groups: DataFrame, targets: DataFrame) -> DataFrame:
    """``source_no, prior, rate``: rates that meet every target, by Newton's method.

    ``groups`` has ``source_no, prior, words``.  The derivative of a source's
    dual is its word count at the current tilt less its target.  Steps are
    bounded, as the dual is flat far from its minimum.
    """
    share = 1 / (1 + F.exp(-(F.log(F.col("prior") / (1 - F.col("prior"))) + F.col("tilt"))))
    used = F.greatest(F.least(F.col("target") / (MOST_COPIES * F.col("source_size")), F.lit(1 - 1e-12)), F.lit(1e-12))
    tilts = stored(
        targets.where("source_size > 0").select(
            "source_no", "source_size", "target", (F.log(used / (1 - used)) - F.log(F.lit(PRIOR / (1 - PRIOR)))).alias("tilt")
        ),
        "tilts",
    )
    for _ in range(NEWTON_STEPS):
        sums = (
            groups.join(tilts, "source_no")
            .withColumn("share", share)
            .groupBy("source_no", "source_size", "target", "tilt")
            .agg(
                (MOST_COPIES * F.sum(F.col("words") * F.col("share"))).alias("taken"),
                (MOST_COPIES * F.sum(F.col("words") * F.col("share") * (1 - F.col("share")))).alias("slope"),
            )
            .withColumn("error", F.col("taken") - F.col("target"))
        )
        step = F.greatest(F.least(F.try_divide("error", "slope"), F.lit(2.0)), F.lit(-2.0))
        settled = F.abs("error") <= TOLERANCE * F.col("source_size")
        tilts = stored(
            sums.select(
                "source_no", "source_size", "target", settled.alias("settled"),
                F.when(settled, F.col("tilt")).otherwise(F.col("tilt") - F.coalesce(step, F.lit(0.0))).alias("tilt"),
            ),
            "tilts",
        )
        if tilts.where("not settled").isEmpty():
            break
    return groups.join(tilts, "source_no").select("source_no", "prior", (MOST_COPIES * share).alias("rate"))


def extra_copies(strata: DataFrame) -> DataFrame:
    """``source_no, prior, size_class, extra``: how many documents of a stratum get
    one more copy than the whole part of their rate.

    A source's strata are settled from the largest documents to the smallest;
    what rounding took too much or too little is passed on to the next.
    """
    fold = """
    aggregate(strata, named_struct('owed', 0D, 'picked', cast(array() as array<struct<prior:double,size_class:int,extra:bigint>>)),
      (done, s) -> transform(
        array(least(s.n, greatest(0L, bigint(round((done.owed + s.wanted) / s.mean))))),
        c -> named_struct(
          'owed', done.owed + s.wanted - c * s.mean,
          'picked', concat(done.picked, array(named_struct('prior', s.prior, 'size_class', s.size_class, 'extra', c)))))[0],
      done -> done.picked)
    """
    order = F.sort_array(F.collect_list(F.struct("size_class", "prior", "n", "mean", "wanted")), asc=False)
    return (
        strata.groupBy("source_no").agg(order.alias("strata"))
        .select("source_no", F.explode(F.expr(fold)).alias("p"))
        .select("source_no", "p.*")
    )


def mix_sources(documents: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for every document.

    The size is the number of words (0 for null); a document without words
    gets no copy.  Which documents of like size get the extra copies follows
    from a hash of their id, so reruns agree.
    """
    sizes = stored(
        documents.select(
            F.col("doc_id").cast("long"),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    targets = stored(source_targets(sizes), "source-targets")
    small = F.col("size") < 64
    numbered = (
        sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("prior", F.when(F.col("size") < SHORT_WORDS, SHORT_PRIOR).otherwise(PRIOR))
        .withColumn(
            "size_class",
            F.when(small, F.col("size")).otherwise(F.floor(F.log2("size") * CLASSES_PER_OCTAVE) - 6 * CLASSES_PER_OCTAVE + 64).cast("int"),
        )
        .withColumn("bucket", F.expr(f"pmod(xxhash64(doc_id), {RANK_BUCKETS}L)"))
    )
    stratum = ["source_no", "prior", "size_class"]
    counted = stored(
        numbered.where("size > 0").groupBy(*stratum, "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")),
        "strata",
    )
    rates = stored(balance(counted.groupBy("source_no", "prior").agg(F.sum("words").alias("words")), targets), "rates")
    strata = (
        counted.groupBy(*stratum).agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
        .join(rates, ["source_no", "prior"])
        .selectExpr(*stratum, "n", "words / n as mean", "words * (rate - floor(rate + 1e-9)) as wanted")
    )
    earlier = Window.partitionBy(*stratum).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        counted.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(extra_copies(strata), stratum)
        .join(rates, ["source_no", "prior"])
        .selectExpr(*stratum, "bucket", "extra - earlier as extra", "floor(rate + 1e-9) as whole")
    )
    within = Window.partitionBy(*stratum, "bucket").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    return (
        numbered.withColumn("rank", F.row_number().over(within))
        .join(plan, [*stratum, "bucket"], "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce(F.col("whole") + (F.col("rank") <= F.col("extra")).cast("int"), F.lit(0)).cast("int").alias("copies"),
        )
    )


def repeat_by_mix(documents: DataFrame) -> DataFrame:
    """The documents as the mix takes them: each as often as it has copies."""
    copies = mix_sources(documents).where("copies > 0").select(F.col("doc_id").alias("__id"), F.col("copies").alias("__copies"))
    return (
        documents.join(copies.dropDuplicates(["__id"]), F.col("doc_id") == F.col("__id"))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*[F.col(f"`{name}`") for name in documents.columns])
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
