"""Model wiring: a label that is an exact function of one indicator is
learned perfectly, models survive save and load, and the stream scores
requests as the batch job does."""

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from creditflow.operators.sampling import key_bucket
from creditflow.operators.stages import EarlyStopping, MeanFiller, MeanFillerModel, OrdinalEncoder, OrdinalEncoderModel, Standardizer
from creditflow.plans import modeling as md


def _toy(spark, n=400):
    rows = [(i, i % 2, float(i % 2), float((i * 7) % 13), None if i % 5 == 0 else float(i % 3)) for i in range(n)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, flag double, noise double, gappy double")


def test_gbt_learns_exact_rule_and_round_trips(spark, scratch):
    table = _toy(spark)
    feats = ["flag", "noise", "gappy"]
    params = md.TreeParams(max_iter=3, min_instances_per_node=1)
    result = md.train_segment(table, feats, "toy", params, save_to=os.path.join(scratch, "toy", "1"))
    assert result.n_train + result.n_test == 400
    assert result.auc == 1.0
    counts = md.confusion(result.test_predictions).collect()[0]
    assert counts.fp == 0 and counts.fn == 0
    loaded = PipelineModel.load(result.path)
    a = {r.SK_ID_CURR: (r.prediction, r.probability) for r in md.scored(result.model, table).collect()}
    b = {r.SK_ID_CURR: (r.prediction, r.probability) for r in md.scored(loaded, table).collect()}
    assert a == b


def test_folds_never_train_on_their_own_rows(spark):
    """What fills a gap in a fold comes from the other folds alone."""
    table = md.labelled(_toy(spark, 120))
    fold = key_bucket("SK_ID_CURR", md.FOLD_SEED, 5)
    seen = []

    class Watched:
        def fit(self, rest):
            seen.append({row.SK_ID_CURR for row in rest.collect()})
            model = md.logistic_pipeline(["flag", "noise", "gappy"]).fit(rest)
            filled = rest.where("gappy is not null").agg(F.avg("gappy")).first()[0]
            assert math.isclose(model.stages[0].getOrDefault("means")[2], filled)
            return model

    aucs = md.cross_validated_auc(table, {"watched": Watched()})
    folds = [{row.SK_ID_CURR for row in table.where(fold == number).collect()} for number in range(5)]
    everyone = set(range(120))
    assert aucs == {"watched": 1.0}
    assert sorted(map(sorted, seen)) == sorted(sorted(everyone - own) for own in folds)


def test_best_candidate_is_chosen():
    assert md.choose_model({"b": 0.7, "a": 0.7, "c": 0.6, "d": None}) == "a"
    assert md.choose_model({"b": None, "a": None}) == "a"


def test_rounds_follow_from_rows_set_aside(spark):
    """The label is learned from ``flag`` on most rows; those set aside contradict it."""
    rows = [(i, float(i % 2), float(i % 2 if i % 5 else 1 - i % 2)) for i in range(400)]
    table = VectorAssembler(inputCols=["flag"], outputCol="features").transform(
        spark.createDataFrame(rows, "id long, flag double, label double")
    )
    trees = GBTClassifier(maxIter=6, maxDepth=1, seed=5)
    assert EarlyStopping(trees, F.col("id") % 5 == 0).fit(table).getNumTrees == 1
    assert EarlyStopping(trees, F.col("id") % 5 == 1).fit(table).getNumTrees == 6
    assert EarlyStopping(trees, F.lit(False)).fit(table).getNumTrees == 6


def test_boosting_works_out_its_rows_once(spark):
    """However many passes the fits take, what leads to their rows runs once for each."""
    worked_out = spark.sparkContext.accumulator(0)

    def counted(value):
        worked_out.add(1)
        return value

    rows = spark.range(400).select("id", (F.col("id") % 2).cast("double").alias("flag"))
    table = VectorAssembler(inputCols=["flag"], outputCol="features").transform(rows)
    table = table.withColumn("label", F.udf(counted, "double")("flag"))
    assert EarlyStopping(GBTClassifier(maxIter=2, maxDepth=1, seed=5), F.col("id") % 5 == 0).fit(table).getNumTrees == 2
    assert worked_out.value == 400


def test_means_of_columns_with_gaps(spark):
    """Null and NaN count as no value, and a column or table without any takes the default."""
    table = spark.createDataFrame([(1.0, None, 2), (float("nan"), None, None), (4.0, None, 5)], "a double, b double, c int")
    filler = MeanFiller(inputCols=["a", "b", "c"], default=7.0)
    assert filler.fit(table).getOrDefault("fillValues") == [2.5, 7.0, 3.5]
    assert filler.fit(table.limit(0)).getOrDefault("fillValues") == [7.0, 7.0, 7.0]
    scaler = Standardizer(inputCols=["a", "b"]).fit(table)
    assert scaler.getOrDefault("present") == [1, 0] and math.isclose(scaler.getOrDefault("stds")[0], 1.5**0.5)


def test_stages_save_and_load(spark, scratch):
    df = spark.createDataFrame([(1.0, "b"), (None, "a"), (3.0, None)], "x double, c string")
    filler = MeanFiller(inputCols=["x"]).fit(df)
    filler.save(os.path.join(scratch, "filler"))
    assert [r.x for r in MeanFillerModel.load(os.path.join(scratch, "filler")).transform(df).collect()] == [1.0, 2.0, 3.0]
    codes = OrdinalEncoder(inputCol="c", outputCol="code").fit(df).transform(df)
    assert [r.code for r in codes.collect()] == [1, 0, None]
    encoder = OrdinalEncoder(inputCol="c", outputCol="code").fit(df)
    encoder.save(os.path.join(scratch, "encoder"))
    loaded = OrdinalEncoderModel.load(os.path.join(scratch, "encoder"))
    assert [r.code for r in loaded.transform(df).collect()] == [1, 0, None]
    new = spark.createDataFrame([("b",), ("new",)], "c string")
    with pytest.raises(Exception, match="unseen category: new"):
        loaded.transform(new).collect()
    lenient = OrdinalEncoder(inputCol="c", handleInvalid="keep").fit(df)
    assert [r.c for r in lenient.transform(new).collect()] == [1, None]
    scaled = Standardizer(inputCols=["x"]).fit(df).transform(df)
    vals = [r.x for r in scaled.collect()]
    assert math.isclose(sum(vals), 0.0, abs_tol=1e-12)
    assert math.isclose(sum(v * v for v in vals) / 3, 1.0)


def test_stream_scores_like_batch(spark, data_root, scratch):
    """The checkpointed request stream gives the batch job's outcomes."""
    from creditflow.jobs.models import stored_training_tables
    from creditflow.plans import features as fp
    from creditflow.plans import requests as rq
    from creditflow.plans.scoring import score_requests
    from creditflow.sources.tables import read_table
    from creditflow.streaming.scoring import scored_requests, start_scoring

    sf = os.path.join(data_root, "sf0.001")
    tables = stored_training_tables(spark, sf, label_fill=False, folder=os.path.join(scratch, "tables"))
    params = md.TreeParams(max_iter=2, min_instances_per_node=5)
    model = md.gbt_pipeline(fp.NO_BUREAU_FEATURES, params).fit(md.labelled(tables["no_bureau"]))
    path = md.model_path(os.path.join(scratch, "models"), "no_bureau_default_model", "1")
    model.write().save(path)

    requests = read_table(spark, sf, "scoring_requests")
    source = os.path.join(scratch, "incoming")
    batch = score_requests(rq.parse_requests(requests), tables["dictionary"], PipelineModel.load(path))
    # The later half arrives first, the older half on the next run.
    middle = requests.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    for part in (requests.where(F.col("received_at") > middle), requests.where(F.col("received_at") <= middle)):
        part.write.mode("append").parquet(source)
        query = start_scoring(spark, source, tables["dictionary"], path, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
        query.awaitTermination()
    streamed = scored_requests(spark, os.path.join(scratch, "out"))

    def outcomes(df):
        return sorted((r.request_id, r.received_at, str(r.reject_reason), r.prediction, None if r.probability is None else round(r.probability, 12))
                      for r in df.collect())

    assert outcomes(streamed) == outcomes(batch)
    assert streamed.count() == requests.select("request_id").distinct().count()
