"""Reports and their operators against plain Python versions, on small made-up rows."""

import math
import random

import numpy as np
import pytest

from creditflow.operators.distributions import numeric_distances, pair_statistics, text_distances
from creditflow.operators.ranking import numbered
from creditflow.plans import reports as rp


def test_positions_follow_the_order(spark):
    pick = random.Random(1)
    rows = [(key, pick.randint(0, 9)) for key in range(500)]
    found = numbered(spark.createDataFrame(rows, "key long, value int"), "value", "key").orderBy("position").collect()
    assert [(r.position, r.value, r.key) for r in found] == [(at, v, k) for at, (v, k) in enumerate(sorted((v, k) for k, v in rows))]


def test_distances_equal_comparison_at_every_value(spark):
    pick = random.Random(2)
    reference = [("a", float(pick.randint(0, 40))) for _ in range(800)] + [("b", pick.random()) for _ in range(200)]
    reference += [("a", None), ("a", math.nan)]
    samples = [("a", week, float(pick.randint(5, 30 + week))) for week in range(3) for _ in range(60)]
    samples += [("b", week, pick.random() ** 2) for week in range(3) for _ in range(40)]
    samples += [("unknown", 1, 2.0), ("b", 9, math.nan)]
    found = numeric_distances(
        spark.createDataFrame(reference, "field string, value double"),
        spark.createDataFrame(samples, "field string, sample int, value double"),
    )
    distances = {(r.field, r.sample): r.distance for r in found.collect()}
    assert len(distances) == 7 and distances.pop(("unknown", 1)) is None
    for (field, sample), distance in distances.items():
        known = [v for f, v in reference if f == field and v is not None and not math.isnan(v)]
        own = [v for f, s, v in samples if (f, s) == (field, sample)]
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        assert math.isclose(distance, max(abs(share(known, x) - share(own, x)) for x in known + own))


def test_text_distances(spark):
    reference = spark.createDataFrame([("f", "x")] * 3 + [("f", "y")], "field string, value string")
    samples = spark.createDataFrame(
        [("f", 1, "x"), ("f", 2, "z"), ("f", 3, "x"), ("f", 3, "y"), ("g", 1, "x")], "field string, sample int, value string"
    )
    found = {(r.field, r.sample): r.distance for r in text_distances(reference, samples).collect()}
    assert found == {("f", 1): 0.25, ("f", 2): 1.0, ("f", 3): 0.25, ("g", 1): None}


@pytest.fixture(scope="module")
def gappy():
    """Columns with gaps: a copy, a constant, one constant only beside another, and amounts far from 0."""
    values = np.random.RandomState(0).rand(240, 6)
    values[:, 1] = 3 * values[:, 0]
    values[::3, 2] = np.nan
    values[:, 3] = 7
    values[:, 4] = np.where(np.arange(240) % 3 == 0, values[:, 4], 5)
    values[:, 5] = 1e9 + 100 * values[:, 5]
    return values


def test_pair_statistics_equal_one_pair_at_a_time(spark, gappy):
    table = spark.createDataFrame([tuple(map(float, row)) for row in gappy], ", ".join(f"f{i} double" for i in range(6)))
    rows = pair_statistics(table.repartition(4), table.columns).collect()
    assert len(rows) == 36
    for row in rows:
        one, other = int(row.column_a[1]), int(row.column_b[1])
        both = ~np.isnan(gappy[:, one]) & ~np.isnan(gappy[:, other])
        a, b = gappy[both, one], gappy[both, other]
        assert row.n == len(a) and math.isclose(row.variance_a, np.var(a, ddof=1), rel_tol=1e-9, abs_tol=1e-12)
        if len(set(a)) < 2 or len(set(b)) < 2:
            assert row.corr is None
        else:
            assert math.isclose(row.corr, np.corrcoef(a, b)[0, 1], abs_tol=1e-9)


def test_feature_selection(spark, gappy):
    rows = [(None if at == 0 else at % 2, *map(float, row), None) for at, row in enumerate(gappy)]
    names = [f"f{i}" for i in range(6)] + ["empty"]
    table = spark.createDataFrame(rows, "TARGET int, " + ", ".join(f"{name} double" for name in names))
    found = {r.feature: r for r in rp.feature_selection(table, names).collect()}
    assert {name for name in names if found[name].kept} == {"f0", "f2", "f4", "f5"}
    assert found["f1"].redundant_with == "f0" and found["f0"].redundant_with is None
    assert found["f3"].variance == 0 and found["f3"].target_corr is None
    assert (found["empty"].non_null_count, found["empty"].variance) == (0, None)
    assert found["f0"].non_null_count == 239


@pytest.mark.parametrize("size", [4, 10, 23])
def test_risk_bands(spark, size):
    pick = random.Random(size)
    rows = [(key, float(key % 3 == 0), pick.choice([0.1, 0.4, 0.9])) for key in range(size)]
    found = rp.risk_bands(spark.createDataFrame(rows, "SK_ID_CURR long, label double, probability double")).orderBy("band").collect()
    order, bands = sorted(rows, key=lambda row: (-row[2], row[0])), []
    for band in range(min(10, size)):
        count = size // 10 + (band < size % 10)
        bands.append(order[:count])
        order = order[count:]
    total, captured = sum(row[1] for row in rows), 0
    assert [r.band for r in found] == list(range(1, len(bands) + 1))
    for row, band in zip(found, bands):
        defaults = sum(one[1] for one in band)
        captured += defaults
        assert (row.applicants, row.defaults) == (len(band), defaults)
        assert (row.max_probability, row.min_probability) == (band[0][2], band[-1][2])
        assert math.isclose(row.captured, captured / total)


def test_orphans_keep_repeated_rows(spark):
    """A row without a key has no parent, whatever keys the parent table holds."""
    child = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "d"), (None, "e")], "k long, note string")
    counts, rows = rp.orphans(child, spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long"), "k")
    assert counts.first().asDict() == {"row_count": 7, "orphan_rows": 4, "orphan_keys": 1}
    assert sorted(map(tuple, rows.collect()), key=str) == [(3, "c"), (3, "c"), (3, "d"), (None, "e")]


def test_a_difference_shows_in_its_column_only(spark):
    rows = [(1.0, 1.0, 5.0, 5.0), (2.0, 2.0 + 1e-12, 5.0, 7.0), (None, 3.0, 0.0, 0.0), (4.0, None, 1.0, 1.0)]
    pairs = spark.createDataFrame(rows, "expected_0 double, found_0 double, expected_1 double, found_1 double")
    found = [tuple(row) for row in rp.compare_columns(pairs, ["one", "two"]).collect()]
    assert found == [("one", 2, 1, 1, None), ("two", 3, 1, 0, 2.0)]
