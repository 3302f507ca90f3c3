"""Generic operators on hand-built rows, including odd rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditflow.operators import aggregates, cleaning, columns, encoding, profiling, sampling


def test_normalize_null_tokens(spark):
    df = spark.createDataFrame([("NaN", 1.0), ("None", float("nan")), (" null", 2.0), ("XNA", None), ("NaT", 3.0)], "t string, x double")
    out = cleaning.normalize_null_tokens(df).collect()
    assert [r.t for r in out] == [None, None, " null", "XNA", None]
    assert [r.x for r in out] == [1.0, None, 2.0, None, 3.0]


def test_replace_with_null(spark):
    df = spark.createDataFrame([(365243, "XNA"), (5, "xna"), (None, " XNA")], "k long, t string")
    out = cleaning.replace_with_null(df, ["XNA"], [365243]).collect()
    assert [(r.k, r.t) for r in out] == [(None, None), (5, "xna"), (None, " XNA")]


def test_impute_class_mean(spark):
    rows = [(1, 0, 2.0), (2, 0, 4.0), (3, 0, None), (4, 1, 10.0), (5, 1, None), (6, None, None)]
    df = spark.createDataFrame(rows, "id int, TARGET int, x double")
    out = {r.id: r.x for r in cleaning.impute_class_mean(df, "TARGET", ["x"]).collect()}
    assert out == {1: 2.0, 2: 4.0, 3: 3.0, 4: 10.0, 5: 10.0, 6: None}


def test_impute_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    assert [r.c for r in cleaning.impute_mode(df, ["c"]).collect()] == ["b", "a", "b", "a", "a"]


def test_label_encode_first_appearance(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "k long, c string")
    encoded, dictionary = encoding.label_encode(df, "c", "k")
    assert [r.c for r in encoded.orderBy("k").collect()] == [0, 1, -1, 0]
    assert sorted((r.c_TEXT or "", r.c) for r in dictionary.collect()) == [("", -1), ("a", 1), ("b", 0)]


def test_contains_indicators(spark):
    names = ["NAME_PORTFOLIO_Cards_mean", "NAME_PORTFOLIO_Cars_mean", "NAME_PORTFOLIO_Cash_mean", "NAME_PORTFOLIO_POS_mean"]
    df = spark.createDataFrame([("Car",), ("",), ("pos",)], "p string")
    out = [sum(r) for r in df.select(*encoding.contains_indicators("p", names)).collect()]
    assert out == [2, 4, 0]


def test_one_hot_long_keeps_null_indicator(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b ")], "k long, c string")
    out = {(r.k, r.indicator): r.value for r in encoding.one_hot_long(df, "k", ["c"]).collect()}
    assert out[(2, "c_nan")] == 1 and out[(1, "c_nan")] == 0
    assert out[(3, "c_b ")] == 1 and out[(1, "c_a")] == 1
    assert len(out) == 9


def test_drop_and_keep_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert columns.drop_columns(df, ["b"]).columns == ["a", "c"]
    with pytest.raises(ValueError):
        columns.drop_columns(df, ["B"])
    assert columns.keep_columns(df, ["c", "a", "zz"]).columns == ["a", "c"]
    with pytest.raises(ValueError):
        columns.keep_columns(df, ["zz"], strict=True)


def test_downcast(spark):
    df = spark.createDataFrame([(1, 1.0, 300.0, 70000), (2, 2.5, 200.0, -5)], "a long, b double, c double, d long")
    narrowed, report = cleaning.downcast_numeric(df)
    plan = {r.column_name: (r.to_type, r.bytes_saved) for r in report.collect()}
    assert plan == {"a": ("tinyint", 14), "b": ("float", 8), "c": ("smallint", 12), "d": ("int", 8)}
    assert [f.dataType.simpleString() for f in narrowed.schema.fields] == ["tinyint", "float", "smallint", "int"]


def test_drop_sparse_columns(spark):
    rows = [(i, i if i < 999 else None, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, sparse long, full long")
    kept, report = profiling.drop_sparse_columns(df, 1000)
    assert kept.columns == ["k", "full"]
    assert {r.column_name: r.non_null_count for r in report.collect()}["sparse"] == 999


def test_aggregate_by_segment_nulls(spark):
    # One active credit with a null debt; one applicant with only a closed credit.
    rows = [(1, "Active", None), (2, "Closed", 5.0), (2, "Sold", 7.0), (3, "Active", 1.0), (3, "Active", 2.0)]
    df = spark.createDataFrame(rows, "k long, s string, debt double")
    out = aggregates.aggregate_by_segment(df, "k", "s", {"_a": "Active", "_c": "Closed"}, {"debt": ["sum", "max"]})
    got = {r.k: (r.debt_sum_a, r.debt_max_a, r.debt_sum_c) for r in out.collect()}
    assert got == {1: (0.0, None, None), 2: (None, None, 5.0), 3: (3.0, 2.0, None)}
    required = aggregates.aggregate_by_segment(df, "k", "s", {"_a": "Active", "_c": "Closed"}, {"debt": ["sum"]}, require="_a")
    assert sorted(r.k for r in required.collect()) == [1, 3]


def test_group_total_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    # A hot key holds a third of the rows; NaN and nulls included.
    keys = np.concatenate([np.zeros(300, dtype=int), rng.integers(1, 50, 600)])
    vals = rng.normal(size=keys.size)
    vals[::17] = np.nan
    pdf = pd.DataFrame({"k": keys, "v": vals})
    df = spark.createDataFrame([(int(k), None if i % 23 == 0 else float(v)) for i, (k, v) in enumerate(zip(keys, vals))], "k long, v double")
    out = aggregates.group_total(df, "k", "v", "total").groupBy("k").agg(F.first("total").alias("t")).collect()
    clean = pd.DataFrame([(int(k), None if i % 23 == 0 else v) for i, (k, v) in enumerate(zip(keys, vals))], columns=["k", "v"])
    expected = clean.groupby("k")["v"].apply(lambda s: s.dropna().sum())
    for r in out:
        assert math.isclose(r.t, expected[r.k], rel_tol=1e-9, abs_tol=1e-9)
    assert aggregates.group_total(df, "k", "v", "total").count() == len(pdf)


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "key")
    a = {r.key: r.split for r in sampling.train_test_split(df, "key", 5).collect()}
    b = {r.key: r.split for r in sampling.train_test_split(df.repartition(7).orderBy(F.desc("key")), "key", 5).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.27 <= share <= 0.33


def test_rebalance_keeps_minority(spark):
    rows = [(i, 1 if i % 10 == 0 else 0) for i in range(20000)]
    df = spark.createDataFrame(rows, "k long, TARGET int")
    out = {r.TARGET: r["count"] for r in sampling.rebalance_sample(df, "TARGET", "k", 5).groupBy("TARGET").count().collect()}
    assert out[1] == 2000
    assert abs(out[0] - 2000) <= 0.15 * 2000


def test_class_density_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=60), 2)
    y = (np.arange(60) % 3 == 0).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)] + [(None, 0)], "f double, TARGET int")
    out = {(r["class"], r.point_index): (r.x, r.density) for r in profiling.class_density(df, ["f"]).collect()}
    for cls, mask in ((0, y == 0), (1, y != 0)):
        v = x[mask]
        h = 0.5 * v.std(ddof=1)
        grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        for i in (0, 57, 199):
            gx, gd = out[(cls, i)]
            assert math.isclose(gx, grid[i], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(gd, dens[i], rel_tol=1e-9)


def test_missing_profile_ranks(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, None, 1.0)], "a long, b string, c double")
    out = {r.column_name: (r.Total_Null, r.rank) for r in profiling.missing_profile(df).collect()}
    assert out == {"b": (2, 1), "c": (1, 2), "a": (0, 3)}


def test_coerce_numeric_strict_fails_on_bad_text(spark):
    # Made-up malformed amounts.
    df = spark.createDataFrame([("12.5",), ("n/a",)], "x string")
    assert [r.x for r in cleaning.coerce_numeric(df, ["x"]).collect()] == [12.5, None]
    with pytest.raises(Exception):
        cleaning.coerce_numeric(df, ["x"], strict=True).collect()


def test_fitted_one_hot_unseen_value(spark):
    from creditflow.operators.stages import VocabularyOneHot

    train = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    other = spark.createDataFrame([("a",), ("z",)], "c string")
    keep = VocabularyOneHot(inputCol="c", handleInvalid="keep").fit(train)
    assert [tuple(r) for r in keep.transform(other).select("c_a", "c_b").collect()] == [(1, 0), (0, 0)]
    strict = VocabularyOneHot(inputCol="c").fit(train)
    with pytest.raises(Exception):
        strict.transform(other).collect()


def test_ordinal_encoder_binary_order(spark):
    from creditflow.operators.stages import OrdinalEncoder

    df = spark.createDataFrame([("b",), ("B",), ("b ",), (None,), ("a",)], "c string")
    out = [r.code for r in OrdinalEncoder(inputCol="c", outputCol="code").fit(df).transform(df).collect()]
    assert out == [2, 0, 3, None, 1]


def test_class_weights(spark):
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(8)] + [(99, None)], "k long, TARGET int")
    out = {r.k: r.weight for r in sampling.class_weights(df, "TARGET").collect()}
    assert out[0] == 3.0 and out[5] == 1.0 and 99 not in out


def test_join_suffixed(spark):
    from creditflow.operators.joins import join_suffixed

    before = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "k long, t string, x int")
    after = spark.createDataFrame([(1, 0), (2, 1)], "k long, t int")
    out = join_suffixed(before, after, "k")
    assert out.columns == ["k", "t_x", "x", "t_y"]
    assert sorted((r.t_x, r.t_y) for r in out.collect()) == [("a", 0), ("b", 1)]


def test_encoders_take_many_values(spark):
    from creditflow.operators import encoding
    from creditflow.operators.stages import OrdinalEncoder

    n = 20_001
    df = spark.range(n).selectExpr("id", f"concat('v', lpad({n} - id, 5, '0')) as word").repartition(7)
    coded, dictionary = encoding.label_encode(df, "word", "id")
    assert dictionary.count() == n
    assert coded.join(df.select("id"), "id").where("word <> id").count() == 0
    ordinal = OrdinalEncoder(inputCol="word", outputCol="code").fit(df).transform(df)
    assert ordinal.where(f"code is null or code <> {n} - 1 - id").count() == 0
    long = encoding.one_hot_long(df.where("id < 2"), "id", ["word"])
    assert long.count() == 2 * (2 + 1)
    assert len(encoding.vocabulary(df, "word")) == n
