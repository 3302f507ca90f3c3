"""Default models per customer segment.

A model is one ``pyspark.ml`` pipeline, saved and loaded as a whole:

1. ``MeanFiller``   nulls take training means (0 for a column without values)
2. ``ClassWeighter`` minority rows weigh majority count / minority count
3. ``VectorAssembler`` the segment's features in model order
4. ``EarlyStopping`` binary boosted trees, seed 5, with as many rounds as a
   fifth of the training applicants call for

Training reads the label-free training tables (no value derived from the
label enters a feature).  The hold-out is chosen from ``SK_ID_CURR`` alone,
so every run, partitioning and row order holds out the same applicants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators.sampling import key_bucket, train_test_split
from creditflow.operators.stages import ClassWeighter, EarlyStopping, MeanFiller, Standardizer
from creditflow.plans.features import KEY, LABEL

#: Which applicants are held out, set aside to stop boosting, and in which fold the others lie.
SEED, VALIDATION_SEED, FOLD_SEED = 5, 6, 7


@dataclass
class TreeParams:
    """Boosted-tree settings.  Defaults are deliberately regularised
    (shallow trees, at least 100 rows per leaf, small steps, row
    subsampling): defaults are rare and weighted up, and deeper trees fit
    the weighted noise of the few defaulters instead of the signal.
    ``max_iter`` is the most rounds; a validation part of the training rows
    decides how many are kept."""

    max_iter: int = 30
    max_depth: int = 3
    step_size: float = 0.05
    max_bins: int = 64
    min_instances_per_node: int = 100
    subsampling_rate: float = 0.8


def labelled(table: DataFrame) -> DataFrame:
    """Rows with a label, with ``label`` as double."""
    return table.where(F.col(LABEL).isNotNull()).withColumn("label", F.col(LABEL).cast("double"))


def gbt_pipeline(features: list[str], params: TreeParams | None = None) -> Pipeline:
    p = params or TreeParams()
    return Pipeline(stages=[
        MeanFiller(inputCols=features, default=0.0),
        ClassWeighter(labelCol="label", weightCol="weight"),
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        EarlyStopping(
            GBTClassifier(
                labelCol="label", featuresCol="features", weightCol="weight", seed=SEED,
                maxIter=p.max_iter, maxDepth=p.max_depth, stepSize=p.step_size, maxBins=p.max_bins,
                minInstancesPerNode=p.min_instances_per_node, subsamplingRate=p.subsampling_rate,
            ),
            validation=key_bucket(KEY, VALIDATION_SEED) < 20,
        ),
    ])


def logistic_pipeline(features: list[str]) -> Pipeline:
    """Logistic regression on standardised features, class-weighted, with an
    elastic-net penalty."""
    scaled = [f"{c}__scaled" for c in features]
    return Pipeline(stages=[
        Standardizer(inputCols=features, outputCols=scaled),
        ClassWeighter(labelCol="label", weightCol="weight"),
        VectorAssembler(inputCols=scaled, outputCol="features", handleInvalid="keep"),
        # Elastic-net penalty: most of the features carry little signal, and
        # the L1 part drops them.
        LogisticRegression(
            labelCol="label", featuresCol="features", weightCol="weight",
            maxIter=50, regParam=0.05, elasticNetParam=0.5,
        ),
    ])


def split(table: DataFrame, test_percent: int = 30) -> tuple[DataFrame, DataFrame]:
    marked = train_test_split(labelled(table), KEY, SEED, test_percent)
    return marked.where(F.col("split") == "train").drop("split"), marked.where(F.col("split") == "test").drop("split")


def probability_and_prediction(transformed: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, the probability of default and the 0/1 prediction:
    1.0 when that probability is at least 0.5."""
    p = vector_to_array("probability")[1]
    return transformed.select(*keep, p.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def scored(model: PipelineModel, table: DataFrame) -> DataFrame:
    """``SK_ID_CURR``, ``label`` (when present), probability of default and
    the 0/1 prediction."""
    keep = [KEY] + (["label"] if "label" in table.columns else [])
    return probability_and_prediction(model.transform(table), keep)


def roc_auc(predictions: DataFrame) -> float | None:
    """ROC AUC of the default probability; None with a single class.
    Computed without down-sampling the curve."""
    classes = predictions.agg(F.count_distinct("label").alias("k")).first()["k"]
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability", numBins=0)
    return float(evaluator.evaluate(predictions))


def confusion(predictions: DataFrame) -> DataFrame:
    """One row: tp, fn, tn, fp of 0/1 predictions, with accuracy, precision,
    recall and the label-based AUC ``(TPR + TNR) / 2``."""
    lab, pred = F.col("label"), F.col("prediction")
    counts = predictions.agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
    )
    tp, fn, tn, fp = (F.col(c).cast("double") for c in ("tp", "fn", "tn", "fp"))
    return counts.select(
        "tp", "fn", "tn", "fp",
        F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        ((F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2).alias("auc_label"),
    )


@dataclass
class SegmentResult:
    segment: str
    model: PipelineModel
    path: str | None
    n_train: int
    n_test: int
    auc: float | None
    test_predictions: DataFrame


def train_segment(
    table: DataFrame, features: list[str], segment: str, params: TreeParams | None = None,
    pipeline: Pipeline | None = None, save_to: str | None = None,
) -> SegmentResult:
    """Split, fit, evaluate and optionally save one segment's model."""
    train, test = split(table)
    model = (pipeline or gbt_pipeline(features, params)).fit(train)
    if save_to:
        model.write().overwrite().save(save_to)
    predictions = scored(model, test)
    counts = train.agg(F.count(F.lit(1)).alias("n")).first()["n"], test.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return SegmentResult(segment, model, save_to, counts[0], counts[1], roc_auc(predictions), predictions)


def candidate_pipelines(features: list[str]) -> dict[str, Pipeline]:
    """The models that compete for a segment, by a name for kind and settings."""
    return {
        "boosted trees, depth 3": gbt_pipeline(features),
        "boosted trees, depth 1": gbt_pipeline(features, TreeParams(max_depth=1, step_size=0.2)),
        "logistic regression, elastic net": logistic_pipeline(features),
    }


def cross_validated_auc(train: DataFrame, pipelines: dict[str, Pipeline], folds: int = 5) -> dict[str, float | None]:
    """Mean ROC AUC of each pipeline over the folds that hold both classes.

    A whole pipeline is fitted without each fold in turn, so the fold's own rows
    change neither its filling, scaling and weights nor the model."""
    fold = key_bucket(KEY, FOLD_SEED, folds)

    def auc(task: tuple[str, int]) -> float | None:
        name, number = task
        rest, own = train.where(fold != number), train.where(fold == number)
        if rest.isEmpty() or own.agg(F.count_distinct("label")).first()[0] < 2:
            return None
        return roc_auc(scored(pipelines[name].fit(rest), own))

    tasks = [(name, number) for name in pipelines for number in range(folds)]
    found = dict(zip(tasks, for_each_segment(auc, tasks, at_once=4)))
    means = {}
    for name in pipelines:
        known = [found[name, number] for number in range(folds) if found[name, number] is not None]
        means[name] = sum(known) / len(known) if known else None
    return means


def choose_model(aucs: dict[str, float | None]) -> str:
    """The name with the highest AUC; ties go to the smallest name, and no AUC comes last."""
    return min(aucs, key=lambda name: (aucs[name] is None, -(aucs[name] or 0.0), name))


def for_each_segment(fit, segments: list, at_once: int | None = None) -> list:
    """Run ``fit`` for every segment (or any independent part) concurrently,
    results in input order.

    Each segment's model is an independent chain of Spark jobs; submitting
    them from separate threads lets the scheduler run both on the cluster at
    once instead of leaving cores idle between one segment's small jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=at_once or len(segments)) as pool:
        return list(pool.map(fit, segments))


def model_path(root: str, name: str, version: str) -> str:
    """Where a model is stored: ``<root>/<name>/<version>``."""
    return f"{root.rstrip('/')}/{name}/{version}"
