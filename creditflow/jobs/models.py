"""Model jobs: splits and weights, segment models, scoring of stored
training tables, model round trips and fitted preprocessing."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import sampling
from creditflow.operators.encoding import label_encode as encode_by_first_appearance
from creditflow.operators.encoding import one_hot_long
from creditflow.operators.joins import join_suffixed
from creditflow.operators.profiling import variance_screen
from creditflow.operators.stages import MeanFiller, OrdinalEncoder, Standardizer, StandardizerModel
from creditflow.plans import features as fp
from creditflow.plans import modeling as md
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import read_table, read_tables
from creditflow.sources.workspace import run_folder

MODEL_VERSION = "1"
REQUEST_MODEL, REQUEST_DICTIONARY = "no_bureau_default_model", "organisation_dictionary"


def stored_training_tables(spark: SparkSession, data_dir: str, label_fill: bool, folder: str | None = None) -> dict[str, DataFrame]:
    """Build the training tables, write them to a run folder and read them
    back.  Training makes several passes over its input; reading stored
    tables keeps each pass a plain scan and cuts the lineage, so a lost
    executor recomputes from Parquet instead of from the raw tables."""
    folder = folder or run_folder(spark, "training-tables" if label_fill else "model-tables")
    built = fp.training_tables(read_tables(spark, data_dir), label_fill=label_fill, stage_dir=f"{folder}/joined")
    outputs = {"with_bureau": built.with_bureau, "no_bureau": built.no_bureau, "organisation_dictionary": built.dictionary}
    md.for_each_segment(lambda name: write_table(outputs[name], f"{folder}/{name}"), list(outputs))
    return {
        "with_bureau": spark.read.parquet(f"{folder}/with_bureau"),
        "no_bureau": spark.read.parquet(f"{folder}/no_bureau"),
        "dictionary": spark.read.parquet(f"{folder}/organisation_dictionary"),
    }


# ------------------------------------------------------------- sampling


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applicants assigned to ``train`` or ``test`` (about 30 %)
    from seed 5 and ``SK_ID_CURR`` alone."""
    app = read_table(spark, data_dir, "application").where(F.col("TARGET").isNotNull())
    return sampling.train_test_split(app.select("SK_ID_CURR"), "SK_ID_CURR", seed=md.SEED)


TRAIN_TEST_SPLIT_SQL = """
SELECT SK_ID_CURR, CASE WHEN ('0x' || substr(md5('5:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8))::BIGINT % 100 < 30
                        THEN 'test' ELSE 'train' END AS split
FROM application WHERE TARGET IS NOT NULL
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applicants with class-balancing weights."""
    app = read_table(spark, data_dir, "application").select("SK_ID_CURR", "TARGET")
    return sampling.class_weights(app, "TARGET")


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT TARGET, count(*) AS n FROM application WHERE TARGET IS NOT NULL GROUP BY TARGET),
m AS (SELECT (SELECT TARGET FROM c ORDER BY n, TARGET LIMIT 1) AS minority,
             (SELECT max(n) FROM c) AS n_maj, (SELECT min(n) FROM c) AS n_min, (SELECT count(*) FROM c) AS k)
SELECT SK_ID_CURR, TARGET,
  CASE WHEN m.k = 2 AND m.n_maj <> m.n_min AND TARGET = m.minority THEN CAST(m.n_maj AS DOUBLE) / m.n_min ELSE 1.0 END AS weight
FROM application, m WHERE TARGET IS NOT NULL
"""


def class_rebalance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes before and after downsampling the majority class; the
    sampled rows are written for training."""
    app = read_table(spark, data_dir, "application")
    labelled = app.where(F.col("TARGET").isNotNull())
    sampled = sampling.rebalance_sample(app, "TARGET", "SK_ID_CURR", seed=md.SEED)
    path = f"{run_folder(spark, 'rebalanced')}/application"
    write_table(sampled, path)
    after = spark.read.parquet(path).groupBy("TARGET").agg(F.count(F.lit(1)).alias("n_after"))
    before = labelled.groupBy("TARGET").agg(F.count(F.lit(1)).alias("n_before"))
    return before.join(after, "TARGET", "left").select(
        "TARGET", "n_before", F.coalesce("n_after", F.lit(0)).cast("long").alias("n_after")
    )


CLASS_REBALANCE_SAMPLE_SQL = """
WITH c AS (SELECT TARGET, count(*) AS n FROM application WHERE TARGET IS NOT NULL GROUP BY TARGET),
m AS (SELECT (SELECT TARGET FROM c ORDER BY n, TARGET LIMIT 1) AS minority,
             CAST((SELECT min(n) FROM c) AS DOUBLE) / (SELECT max(n) FROM c) AS keep, (SELECT count(*) FROM c) AS k)
SELECT a.TARGET, count(*) AS n_before,
  count(*) FILTER (WHERE m.k < 2 OR a.TARGET = m.minority OR
    ('0x' || substr(md5('5:' || CAST(a.SK_ID_CURR AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < m.keep) AS n_after
FROM application a, m WHERE a.TARGET IS NOT NULL GROUP BY a.TARGET
"""


# ------------------------------------------------------------- models


def publish_request_model(
    spark: SparkSession, data_dir: str, models_dir: str, version: str = MODEL_VERSION, params: md.TreeParams | None = None
) -> None:
    """Train the no-bureau model and store it under ``models_dir``, with the
    organisation dictionary that its features were built with."""
    tables = stored_training_tables(spark, data_dir, label_fill=False)
    model = md.gbt_pipeline(fp.NO_BUREAU_FEATURES, params).fit(md.labelled(tables["no_bureau"]))
    model.write().save(md.model_path(models_dir, REQUEST_MODEL, version))
    write_table(tables["dictionary"], md.model_path(models_dir, REQUEST_DICTIONARY, version))


def fit_segments(spark: SparkSession, data_dir: str, params: md.TreeParams | None = None, folder: str | None = None):
    """Train, evaluate and save each segment's model; returns the stored
    training tables and one result per segment."""
    folder = folder or run_folder(spark, "models")
    tables = stored_training_tables(spark, data_dir, label_fill=False, folder=f"{folder}/tables")
    def fit(segment: str):
        path = md.model_path(f"{folder}/models", f"{segment}_default_model", MODEL_VERSION)
        return md.train_segment(tables[segment], fp.SEGMENT_FEATURES[segment], segment, params, save_to=path)

    return tables, md.for_each_segment(fit, list(fp.SEGMENT_FEATURES))


def train_segment_models(spark: SparkSession, data_dir: str, params: md.TreeParams | None = None) -> DataFrame:
    """Train, evaluate and save one model per segment: hold-out sizes, ROC
    AUC of the probability and the label-based AUC of the 0/1 predictions."""
    _, results = fit_segments(spark, data_dir, params)
    parts = []
    for r in results:
        c = md.confusion(r.test_predictions)
        parts.append(c.select(
            F.lit(r.segment).alias("segment"),
            F.lit(r.n_train).cast("long").alias("n_train"),
            F.lit(r.n_test).cast("long").alias("n_test"),
            F.lit(r.auc).cast("double").alias("auc"),
            "auc_label",
        ))
    return parts[0].unionByName(parts[1])


def confusion_counts(spark: SparkSession, data_dir: str, params: md.TreeParams | None = None) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of each segment model
    on its hold-out."""
    _, results = fit_segments(spark, data_dir, params)
    parts = [
        md.confusion(r.test_predictions).select(
            F.lit(r.segment).alias("segment"), "tp", "fp", "tn", "fn", "accuracy", "precision", "recall"
        )
        for r in results
    ]
    return parts[0].unionByName(parts[1])


def train_classifier(spark: SparkSession, data_dir: str, params: md.TreeParams | None = None) -> DataFrame:
    """Fit the no-bureau model on all its labelled applicants, save it, and
    report its training-set ROC AUC."""
    folder = run_folder(spark, "classifier")
    tables = stored_training_tables(spark, data_dir, label_fill=False, folder=f"{folder}/tables")
    train = md.labelled(tables["no_bureau"])
    model = md.gbt_pipeline(fp.NO_BUREAU_FEATURES, params).fit(train)
    model.write().save(md.model_path(f"{folder}/models", "no_bureau_default_model", MODEL_VERSION))
    auc = md.roc_auc(md.scored(model, train))
    n = train.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return spark.range(1).select(
        F.lit("no_bureau").alias("segment"), F.lit(n).cast("long").alias("n_rows"),
        F.lit(len(fp.NO_BUREAU_FEATURES)).cast("int").alias("n_features"), F.lit(auc).cast("double").alias("train_auc"),
    )


def score_feature_table(spark: SparkSession, data_dir: str, params: md.TreeParams | None = None) -> DataFrame:
    """Score every applicant of both stored training tables with its
    segment's saved model (each loaded once) and write the predictions."""
    folder = run_folder(spark, "scores")
    tables, results = fit_segments(spark, data_dir, params, folder=folder)
    parts = []
    for r in results:
        model = PipelineModel.load(r.path)
        parts.append(md.scored(model, tables[r.segment]).select(
            "SK_ID_CURR", F.lit(r.segment).alias("segment"), "probability", "prediction"
        ))
    predictions = parts[0].unionByName(parts[1])
    write_table(predictions, f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")


def prediction_balance(spark: SparkSession, data_dir: str, params: md.TreeParams | None = None) -> DataFrame:
    """Per segment and class: labelled applicants with that label and
    applicants predicted in that class."""
    scores = score_feature_table(spark, data_dir, params)
    labels = read_table(spark, data_dir, "application").select("SK_ID_CURR", "TARGET")
    rows = scores.join(labels, "SK_ID_CURR", "left")
    # Each applicant is counted against both class labels in one grouped
    # pass; partial aggregation keeps the doubled rows map-side.
    per_label = rows.select("segment", "TARGET", "prediction", F.explode(F.array(F.lit(0), F.lit(1))).alias("label"))
    return per_label.groupBy("segment", "label").agg(
        F.count_if(F.col("TARGET") == F.col("label")).alias("actual"),
        F.count_if(F.col("prediction") == F.col("label").cast("double")).alias("predicted"),
    )


def model_roundtrip(spark: SparkSession, data_dir: str, params: md.TreeParams | None = None) -> DataFrame:
    """Fit the no-bureau model, save it under name and version, reload it
    from that path and score the no-bureau table with both."""
    folder = run_folder(spark, "roundtrip")
    tables = stored_training_tables(spark, data_dir, label_fill=False, folder=f"{folder}/tables")
    table = tables["no_bureau"]
    train, _ = md.split(table)
    model = md.gbt_pipeline(fp.NO_BUREAU_FEATURES, params).fit(train)
    path = md.model_path(f"{folder}/models", "no_bureau_default_model", MODEL_VERSION)
    model.write().save(path)
    loaded = PipelineModel.load(path)
    saved = md.scored(model, table).select(
        "SK_ID_CURR", F.col("prediction").alias("prediction_saved"), F.col("probability").alias("probability_saved")
    )
    again = md.scored(loaded, table).select(
        "SK_ID_CURR", F.col("prediction").alias("prediction_loaded"), F.col("probability").alias("probability_loaded")
    )
    return saved.join(again, "SK_ID_CURR").select(
        "SK_ID_CURR", "prediction_saved", "prediction_loaded", "probability_saved", "probability_loaded"
    )


def train_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """A class-weighted logistic regression per segment, on standardised
    features, with the same hold-out as the boosted trees."""
    tables = stored_training_tables(spark, data_dir, label_fill=False)
    def fit(segment: str):
        feats = fp.SEGMENT_FEATURES[segment]
        return md.train_segment(tables[segment], feats, segment, pipeline=md.logistic_pipeline(feats))

    parts = []
    for segment, r in zip(fp.SEGMENT_FEATURES, md.for_each_segment(fit, list(fp.SEGMENT_FEATURES))):
        parts.append(spark.range(1).select(
            F.lit(segment).alias("segment"), F.lit(r.n_train).cast("long").alias("n_train"),
            F.lit(r.n_test).cast("long").alias("n_test"), F.lit(r.auc).cast("double").alias("auc"),
        ))
    return parts[0].unionByName(parts[1])


def tune_segment_models(spark: SparkSession, data_dir: str, candidates=md.candidate_pipelines) -> DataFrame:
    """Choose each segment's model by cross-validation on its training part,
    save the winner, and test it once on the hold-out.  ``candidates`` gives the
    competing pipelines for a list of features."""
    folder = run_folder(spark, "tuned-models")
    tables = stored_training_tables(spark, data_dir, label_fill=False, folder=f"{folder}/tables")

    def tune(segment: str) -> list[tuple]:
        pipelines = candidates(fp.SEGMENT_FEATURES[segment])
        aucs = md.cross_validated_auc(md.split(tables[segment])[0], pipelines)
        best = md.choose_model(aucs)
        path = md.model_path(f"{folder}/models", f"{segment}_default_model", MODEL_VERSION)
        winner = md.train_segment(tables[segment], fp.SEGMENT_FEATURES[segment], segment, pipeline=pipelines[best], save_to=path)
        return [(segment, name, auc, name == best, winner.auc if name == best else None) for name, auc in aucs.items()]

    rows = [row for found in md.for_each_segment(tune, list(fp.SEGMENT_FEATURES)) for row in found]
    return spark.createDataFrame(rows, "segment string, candidate string, cv_auc double, chosen boolean, holdout_auc double")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled no-bureau applicants with their 65 features as one ordered
    array (nulls kept)."""
    table = stored_training_tables(spark, data_dir, label_fill=True)["no_bureau"]
    return table.where(F.col("TARGET").isNotNull()).select(
        "SK_ID_CURR", F.col("TARGET").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in fp.NO_BUREAU_FEATURES]).alias("features"),
    )


def low_variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of each no-bureau feature and whether it is above 0."""
    table = stored_training_tables(spark, data_dir, label_fill=True)["no_bureau"]
    return variance_screen(table, fp.NO_BUREAU_FEATURES, threshold=0.0)


def _low_variance_screen_sql() -> str:
    from creditflow.jobs.features import BUILD_TRAINING_TABLES_SQL

    return f"""
WITH t AS ({BUILD_TRAINING_TABLES_SQL}),
v AS (SELECT feature, CASE WHEN count(value) >= 2 THEN var_samp(value) END AS variance
      FROM t WHERE segment = 'no_bureau' GROUP BY feature)
SELECT feature, variance, coalesce(variance > 0, false) AS kept FROM v
"""


LOW_VARIANCE_SCREEN_SQL = _low_variance_screen_sql()


# ------------------------------------------------------------- preprocessing

SCALED_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "EXT_SOURCE_2", "EXT_SOURCE_3"]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four application amounts mean-filled and scaled to unit population
    variance; the fitted scaler is saved and reloaded."""
    app = read_table(spark, data_dir, "application")
    model = Standardizer(inputCols=SCALED_COLUMNS).fit(app)
    path = f"{run_folder(spark, 'scaler')}/standardizer"
    model.save(path)
    return StandardizerModel.load(path).transform(app).select("SK_ID_CURR", *SCALED_COLUMNS)


STANDARDIZE_FEATURES_SQL = """
WITH a AS (SELECT SK_ID_CURR, """ + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in SCALED_COLUMNS
) + """ FROM application),
m AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}" for c in SCALED_COLUMNS) + """ FROM a),
f AS (SELECT SK_ID_CURR, """ + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in SCALED_COLUMNS) + """ FROM a, m),
s AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in SCALED_COLUMNS) + """ FROM f)
SELECT SK_ID_CURR, """ + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in SCALED_COLUMNS
) + " FROM f, s"


def preprocessor_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mean filling and income-type indexing on applications, save the
    fitted preprocessor, reload it and apply the reloaded one."""
    app = read_table(spark, data_dir, "application")
    pipe = Pipeline(stages=[
        MeanFiller(inputCols=["EXT_SOURCE_3", "AMT_ANNUITY"]),
        OrdinalEncoder(inputCol="NAME_INCOME_TYPE", outputCol="NAME_INCOME_TYPE_index"),
    ])
    path = f"{run_folder(spark, 'preprocessor')}/preprocessor"
    pipe.fit(app).write().save(path)
    return PipelineModel.load(path).transform(app).select("SK_ID_CURR", "EXT_SOURCE_3", "AMT_ANNUITY", "NAME_INCOME_TYPE_index")


_INCOME_CODES = """
codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT NAME_INCOME_TYPE AS v FROM application WHERE NAME_INCOME_TYPE IS NOT NULL))"""

_MEANS = """
m AS (SELECT avg(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS e,
             avg(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS y FROM application)"""

PREPROCESSOR_ROUNDTRIP_SQL = f"""
WITH {_INCOME_CODES}, {_MEANS}
SELECT a.SK_ID_CURR, coalesce(CASE WHEN isnan(a.EXT_SOURCE_3) THEN NULL ELSE a.EXT_SOURCE_3 END, m.e) AS EXT_SOURCE_3,
       coalesce(CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END, m.y) AS AMT_ANNUITY,
       codes.code AS NAME_INCOME_TYPE_index
FROM application a CROSS JOIN m LEFT JOIN codes ON a.NAME_INCOME_TYPE = codes.v
"""


def _column_transformer(app: DataFrame, in_place: bool) -> DataFrame:
    outputs = {"AMT_ANNUITY": "impute__AMT_ANNUITY", "EXT_SOURCE_3": "impute__EXT_SOURCE_3",
               "NAME_INCOME_TYPE": "ordinal__NAME_INCOME_TYPE"}
    out = (lambda c: c) if in_place else outputs.get
    pipe = Pipeline(stages=[
        MeanFiller(inputCols=["AMT_ANNUITY", "EXT_SOURCE_3"], outputCols=[out("AMT_ANNUITY"), out("EXT_SOURCE_3")]),
        OrdinalEncoder(inputCol="NAME_INCOME_TYPE", outputCol=out("NAME_INCOME_TYPE")),
    ])
    transformed = pipe.fit(app).transform(app)
    if in_place:
        return transformed.select(*app.columns)
    return transformed.select("SK_ID_CURR", *outputs.values())


def column_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean filling of two columns and ordinal codes of the income type,
    output under ``<transformer>__<column>`` names beside the key."""
    return _column_transformer(read_table(spark, data_dir, "application"), in_place=False)


COLUMN_TRANSFORM_SQL = f"""
WITH {_INCOME_CODES}, {_MEANS}
SELECT a.SK_ID_CURR, coalesce(CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END, m.y) AS impute__AMT_ANNUITY,
       coalesce(CASE WHEN isnan(a.EXT_SOURCE_3) THEN NULL ELSE a.EXT_SOURCE_3 END, m.e) AS impute__EXT_SOURCE_3,
       codes.code AS ordinal__NAME_INCOME_TYPE
FROM application a CROSS JOIN m LEFT JOIN codes ON a.NAME_INCOME_TYPE = codes.v
"""


def column_transform_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same transformers applied in place: every application column
    under its own name and in source order."""
    return _column_transformer(read_table(spark, data_dir, "application"), in_place=True)


COLUMN_TRANSFORM_IN_PLACE_SQL = f"""
WITH {_INCOME_CODES}, {_MEANS}
SELECT a.* REPLACE (
  coalesce(CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END, m.y) AS AMT_ANNUITY,
  coalesce(CASE WHEN isnan(a.EXT_SOURCE_3) THEN NULL ELSE a.EXT_SOURCE_3 END, m.e) AS EXT_SOURCE_3,
  codes.code AS NAME_INCOME_TYPE)
FROM application a CROSS JOIN m LEFT JOIN codes ON a.NAME_INCOME_TYPE = codes.v
"""


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation codes in sorted value order."""
    app = read_table(spark, data_dir, "application")
    model = OrdinalEncoder(inputCol="OCCUPATION_TYPE", outputCol="OCCUPATION_TYPE_code").fit(app)
    return model.transform(app).select("SK_ID_CURR", "OCCUPATION_TYPE_code")


ORDINAL_ENCODE_SQL = """
WITH codes AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code
               FROM (SELECT DISTINCT OCCUPATION_TYPE AS v FROM application WHERE OCCUPATION_TYPE IS NOT NULL))
SELECT a.SK_ID_CURR, codes.code AS OCCUPATION_TYPE_code FROM application a LEFT JOIN codes ON a.OCCUPATION_TYPE = codes.v
"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation codes by first appearance in ascending ``SK_ID_CURR``."""
    app = read_table(spark, data_dir, "application").select("SK_ID_CURR", "ORGANIZATION_TYPE")
    encoded, _ = encode_by_first_appearance(app, "ORGANIZATION_TYPE", "SK_ID_CURR")
    return encoded


LABEL_ENCODE_SQL = """
WITH d AS (SELECT ORGANIZATION_TYPE AS t, row_number() OVER (ORDER BY min(SK_ID_CURR), ORGANIZATION_TYPE) - 1 AS code
           FROM application WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1)
SELECT a.SK_ID_CURR, CASE WHEN a.ORGANIZATION_TYPE IS NULL THEN -1 ELSE d.code END AS ORGANIZATION_TYPE
FROM application a LEFT JOIN d ON a.ORGANIZATION_TYPE = d.t
"""


def join_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant's organisation text (``_x``) beside its code (``_y``), to
    check an encoding against the table it came from."""
    app = read_table(spark, data_dir, "application").select("SK_ID_CURR", "ORGANIZATION_TYPE")
    encoded, _ = encode_by_first_appearance(app, "ORGANIZATION_TYPE", "SK_ID_CURR")
    return join_suffixed(app, encoded, "SK_ID_CURR")


JOIN_BEFORE_AFTER_SQL = """
WITH e AS (""" + LABEL_ENCODE_SQL + """)
SELECT a.SK_ID_CURR, a.ORGANIZATION_TYPE AS ORGANIZATION_TYPE_x, e.ORGANIZATION_TYPE AS ORGANIZATION_TYPE_y
FROM application a JOIN e ON a.SK_ID_CURR = e.SK_ID_CURR
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income type and occupation one-hot encoded from the values found in
    the data, plus a null indicator each; returned long."""
    app = read_table(spark, data_dir, "application").select("SK_ID_CURR", "NAME_INCOME_TYPE", "OCCUPATION_TYPE")
    return one_hot_long(app, "SK_ID_CURR", ["NAME_INCOME_TYPE", "OCCUPATION_TYPE"], nan_as_category=True)


ONE_HOT_SQL = """
WITH v AS (SELECT DISTINCT 'NAME_INCOME_TYPE' AS c, NAME_INCOME_TYPE AS v FROM application WHERE NAME_INCOME_TYPE IS NOT NULL
           UNION ALL SELECT DISTINCT 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM application WHERE OCCUPATION_TYPE IS NOT NULL)
SELECT a.SK_ID_CURR, v.c || '_' || v.v AS indicator,
       CASE WHEN (CASE WHEN v.c = 'NAME_INCOME_TYPE' THEN a.NAME_INCOME_TYPE ELSE a.OCCUPATION_TYPE END) = v.v THEN 1 ELSE 0 END AS value
FROM application a, v
UNION ALL SELECT SK_ID_CURR, 'NAME_INCOME_TYPE_nan', CASE WHEN NAME_INCOME_TYPE IS NULL THEN 1 ELSE 0 END FROM application
UNION ALL SELECT SK_ID_CURR, 'OCCUPATION_TYPE_nan', CASE WHEN OCCUPATION_TYPE IS NULL THEN 1 ELSE 0 END FROM application
"""
