"""``pyspark.ml`` stages for learned preprocessing.

Most estimators learn a small state in one pass (means, deviations,
class counts) and their models apply it as column expressions.  Ordinal codes
are a table, as there may be many.  All of them save and load with the rest of a
``Pipeline`` through the default params writer and reader.
"""

from __future__ import annotations

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasLabelCol, HasOutputCol, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.expressions import flag, nan_to_null
from creditflow.operators.columns import q
from creditflow.operators.encoding import apply_dictionary, vocabulary
from creditflow.operators.ranking import numbered


def column_statistics(dataset: DataFrame, columns: list[str], **statistics) -> list[dict]:
    """Aggregates of each column's values as doubles, NaN counting as null; without rows, nothing for a column.

    ``statistics`` are aggregate functions by name.  The columns are turned into
    rows and grouped, so that generated code stays small however many there are."""
    values = F.array(*[nan_to_null(q(c).cast("double")) for c in columns])
    grouped = dataset.select(F.posexplode(values).alias("position", "value")).groupBy("position")
    found = {r["position"]: r.asDict() for r in grouped.agg(*[f("value").alias(name) for name, f in statistics.items()]).collect()}
    return [found.get(i, {}) for i in range(len(columns))]


class _HasFillValues(Params):
    fillValues = Param(Params._dummy(), "fillValues", "value filled into each input column", TypeConverters.toListFloat)


class MeanFiller(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill nulls and NaN with each column's mean over non-null values; a
    column without any value is filled with ``default``."""

    default = Param(Params._dummy(), "default", "fill for a column without values", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, default=0.0):
        super().__init__()
        self._setDefault(default=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MeanFillerModel":
        cols = self.getInputCols()
        means = [found.get("mean") for found in column_statistics(dataset, cols, mean=F.avg)]
        default = self.getOrDefault(self.default)
        values = [default if mean is None else float(mean) for mean in means]
        out = self.getOutputCols() if self.isSet(self.outputCols) else cols
        return MeanFillerModel(inputCols=cols, outputCols=out, fillValues=values)


class MeanFillerModel(Model, HasInputCols, HasOutputCols, _HasFillValues, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, fillValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols, outs, vals = self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.fillValues)
        return dataset.withColumns(
            {o: F.coalesce(nan_to_null(q(c).cast("double")), F.lit(v)) for c, o, v in zip(cols, outs, vals)}
        )


class _HasHandling(Params):
    handleInvalid = Param(
        Params._dummy(), "handleInvalid", "'error' fails on unseen values, 'keep' encodes them as missing",
        TypeConverters.toString,
    )


class OrdinalEncoder(Estimator, HasInputCol, HasOutputCol, _HasHandling, DefaultParamsReadable, DefaultParamsWritable):
    """Integer codes in sorted value order: the 0-based position of each
    value in the binary-sorted list of distinct non-null values; null stays
    null.

    The fitted codes are a stored table (``label, code``), however many values
    there are; it is joined to encode, and saved beside the model's settings."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, handleInvalid="error"):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "OrdinalEncoderModel":
        labels = dataset.select(q(self.getInputCol()).cast("string").alias("label")).where("label is not null").distinct()
        model = OrdinalEncoderModel(
            inputCol=self.getInputCol(),
            outputCol=self.getOutputCol() if self.isSet(self.outputCol) else self.getInputCol(),
            handleInvalid=self.getOrDefault(self.handleInvalid),
        )
        model.codes = numbered(labels, "label", name="code")
        return model


class OrdinalEncoderModel(Model, HasInputCol, HasOutputCol, _HasHandling, MLReadable, MLWritable):
    codes: DataFrame

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, handleInvalid="error"):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name = self.getInputCol()
        strict = self.getOrDefault(self.handleInvalid) == "error"
        coded = apply_dictionary(
            dataset, name, self.codes, "label", "code", output="__code", null_code=None, unseen_code=UNSEEN if strict else None
        )
        code = q("__code")
        if strict:
            unseen = F.raise_error(F.concat(F.lit("unseen category: "), q(name)))
            code = F.when(code == UNSEEN, unseen.cast("long")).otherwise(code)
        return coded.withColumn(self.getOutputCol(), code.cast("int")).drop("__code")

    def copy(self, extra=None) -> "OrdinalEncoderModel":
        copied = super().copy(extra)
        copied.codes = self.codes
        return copied

    def write(self) -> "_EncoderWriter":
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> "_EncoderReader":
        return _EncoderReader(cls)


#: Marks a value that fitting never saw.
UNSEEN = -2


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.codes.write.parquet(f"{path}/codes")


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> OrdinalEncoderModel:
        model = super().load(path)
        model.codes = self.sparkSession.read.schema("label string, code long").parquet(f"{path}/codes")
        return model


class _HasLabels(_HasHandling):
    labels = Param(Params._dummy(), "labels", "fitted vocabulary in code order", TypeConverters.toListString)


class VocabularyOneHot(Estimator, HasInputCol, _HasLabels, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column ``<input>_<value>`` per value learned in fitting, named
    after its value.  A value never seen in fitting fails the job by default
    (``handleInvalid='error'``) or gives all zeros (``'keep'``)."""

    @keyword_only
    def __init__(self, *, inputCol=None, handleInvalid="error"):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "VocabularyOneHotModel":
        return VocabularyOneHotModel(
            inputCol=self.getInputCol(), labels=vocabulary(dataset, self.getInputCol()),
            handleInvalid=self.getOrDefault(self.handleInvalid),
        )


class VocabularyOneHotModel(Model, HasInputCol, _HasLabels, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCol=None, labels=None, handleInvalid="error"):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._set(**self._input_kwargs)

    def indicator_names(self) -> list[str]:
        return [f"{self.getInputCol()}_{v}" for v in self.getOrDefault(self.labels)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name = self.getInputCol()
        c = q(name)
        labels = self.getOrDefault(self.labels)
        if self.getOrDefault(self.handleInvalid) == "error":
            checked = F.when(
                c.isNotNull() & ~c.isin(labels), F.raise_error(F.concat(F.lit(f"unseen {name}: "), c))
            )
            return dataset.withColumns(
                {n: F.coalesce(checked.cast("int"), flag(c == F.lit(v))) for n, v in zip(self.indicator_names(), labels)}
            )
        return dataset.withColumns({n: flag(c == F.lit(v)) for n, v in zip(self.indicator_names(), labels)})


class _HasWeights(Params):
    weightCol = Param(Params._dummy(), "weightCol", "output weight column", TypeConverters.toString)
    minorityWeight = Param(Params._dummy(), "minorityWeight", "weight of minority rows", TypeConverters.toFloat)
    minorityLabel = Param(Params._dummy(), "minorityLabel", "minority class label", TypeConverters.toFloat)


class ClassWeighter(Estimator, HasLabelCol, _HasWeights, DefaultParamsReadable, DefaultParamsWritable):
    """Class-balancing weights: 1 for majority rows and majority count over
    minority count for minority rows (both 1 on a tie)."""

    @keyword_only
    def __init__(self, *, labelCol="label", weightCol="weight"):
        super().__init__()
        self._setDefault(labelCol="label", weightCol="weight")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ClassWeighterModel":
        counts = {
            r["l"]: r["n"]
            for r in dataset.where(q(self.getLabelCol()).isNotNull())
            .groupBy(q(self.getLabelCol()).cast("double").alias("l"))
            .agg(F.count(F.lit(1)).alias("n"))
            .limit(3)
            .collect()
        }
        if len(counts) > 2:
            raise ValueError("class weights need a binary label")
        if len(counts) < 2 or len(set(counts.values())) == 1:
            minority, weight = 1.0, 1.0
        else:
            (minority, n_min), (_, n_maj) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
            weight = n_maj / n_min
        return ClassWeighterModel(
            labelCol=self.getLabelCol(), weightCol=self.getOrDefault(self.weightCol),
            minorityLabel=float(minority), minorityWeight=float(weight),
        )


class ClassWeighterModel(Model, HasLabelCol, _HasWeights, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, labelCol="label", weightCol="weight", minorityLabel=1.0, minorityWeight=1.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getLabelCol() not in dataset.columns:
            # Scoring input has no label; weights only matter in fitting.
            return dataset.withColumn(self.getOrDefault(self.weightCol), F.lit(1.0))
        label = q(self.getLabelCol()).cast("double")
        w = F.when(label == F.lit(self.getOrDefault(self.minorityLabel)), F.lit(self.getOrDefault(self.minorityWeight)))
        return dataset.withColumn(self.getOrDefault(self.weightCol), w.otherwise(F.lit(1.0)))


class EarlyStopping(Estimator):
    """Fit boosted trees with as many rounds as rows set aside call for.

    ``trees`` is a ``GBTClassifier`` whose ``maxIter`` is the most rounds tried.
    They are first fitted without the rows that ``validation`` marks; the round
    with the smallest loss on those rows is where the final fit, on all rows,
    stops.  Without a usable loss (no marked or no other rows) all rounds are kept.

    Each fit reads its rows several times, so what they take is kept on the
    executors' disks meanwhile; memory is left to the trees."""

    #: Column that marks the rows set aside.
    ASIDE = "__aside"

    def __init__(self, trees, validation: Column):
        super().__init__()
        self.trees, self.validation = trees, validation

    def rounds(self, kept: DataFrame) -> int:
        aside, rest = kept.where(q(self.ASIDE)), kept.where(~q(self.ASIDE))
        if aside.isEmpty() or rest.isEmpty():
            return self.trees.getMaxIter()
        losses = self.trees.fit(rest).evaluateEachIteration(aside)
        return 1 + min(range(len(losses)), key=losses.__getitem__)

    def _fit(self, dataset: DataFrame):
        trees = self.trees
        inputs = [trees.getLabelCol(), trees.getFeaturesCol()] + ([trees.getWeightCol()] if trees.isDefined(trees.weightCol) else [])
        kept = dataset.select(*[q(c) for c in inputs], self.validation.alias(self.ASIDE)).persist(StorageLevel.DISK_ONLY)
        try:
            return trees.copy({trees.maxIter: self.rounds(kept)}).fit(kept)
        finally:
            kept.unpersist()


class _HasScaling(Params):
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population standard deviations", TypeConverters.toListFloat)
    present = Param(Params._dummy(), "present", "1 when the column had a value", TypeConverters.toListInt)


class Standardizer(Estimator, HasInputCols, HasOutputCols, _HasScaling, DefaultParamsReadable, DefaultParamsWritable):
    """Mean filling followed by standard scaling with the population standard
    deviation of the filled column; a zero deviation scales to 0 and a
    column without any value stays null.  Fitted in one aggregate."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        cols = self.getInputCols()
        found = column_statistics(
            dataset, cols, mean=F.avg, variance=F.var_pop, known=F.count, rows=lambda _: F.count(F.lit(1))
        )
        means, stds, present = [], [], []
        for column in found:
            if not column.get("known"):
                means.append(0.0), stds.append(0.0), present.append(0)
                continue
            # Filling with the mean keeps the mean and shrinks the spread:
            # the filled column's variance is var_pop(values) * k / n.
            means.append(float(column["mean"]))
            stds.append(float((column["variance"] * column["known"] / column["rows"]) ** 0.5))
            present.append(1)
        out = self.getOutputCols() if self.isSet(self.outputCols) else cols
        return StandardizerModel(inputCols=cols, outputCols=out, means=means, stds=stds, present=present)


class StandardizerModel(Model, HasInputCols, HasOutputCols, _HasScaling, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, stds=None, present=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols, outs = self.getInputCols(), self.getOutputCols()
        means, stds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        present = self.getOrDefault(self.present)
        exprs = {}
        for c, o, m, s, p in zip(cols, outs, means, stds, present):
            if not p:
                exprs[o] = F.lit(None).cast("double")
                continue
            filled = F.coalesce(nan_to_null(q(c).cast("double")), F.lit(m))
            exprs[o] = F.lit(0.0) if s == 0 else (filled - F.lit(m)) / F.lit(s)
        return dataset.withColumns(exprs)
