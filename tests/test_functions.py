"""Scalar expressions on hand-built rows."""



from creditflow.functions import days_from, lenient_number, safe_ratio, sanitize_name, truncated_ratio


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (0.0, 5.0), (None, 5.0), (float("nan"), 1.0), (7.0, 2.0)], "a double, b double")
    out = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    assert out == [None, None, 0.0, None, None, 3.5]


def test_truncated_ratio(spark):
    df = spark.createDataFrame([(10.9, 2.9), (5.0, 0.9), (-7.9, 2.0), (0.4, 10.0)], "a double, b double")
    assert [r[0] for r in df.select(truncated_ratio("a", "b")).collect()] == [5.0, 0.0, -3.5, 0.0]


def test_days_from(spark):
    df = spark.createDataFrame([("2021-9-1",), ("2021-09-29",), ("not a date",), (None,)], "d string")
    out = [r[0] for r in df.select(days_from("d", "2021-09-29")).collect()]
    assert out == [-28, 0, None, None]


def test_lenient_number(spark):
    # Made-up junk values of the kind malformed requests carry.
    values = ["1234.5", " 12 ", "", "n/a", "12,5", "abc", "NaN", "Infinity", "-3e2", None, "1e999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r[0] for r in df.select(lenient_number("v")).collect()]
    assert out == [1234.5, 12.0, None, None, None, None, None, None, -300.0, None, None]


def test_sanitize_name():
    assert sanitize_name("Waiters/barmen staff") == "Waiters_barmen_staff"
    assert sanitize_name("Low-skill Laborers") == "Low_skill_Laborers"
    assert sanitize_name("Cash loan (non-earmarked)") == "Cash_loan__non_earmarked_"
