"""Feature blocks, request parsing and models on hand-built rows."""

import json
import math

from pyspark.sql import functions as F

from creditflow.plans import features as fp
from creditflow.plans import modeling as md
from creditflow.plans import requests as rq
from creditflow.schemas import BUREAU, BUREAU_BALANCE, INSTALLMENTS_PAYMENTS, PREVIOUS_APPLICATION


def test_feature_counts():
    assert len(fp.NO_BUREAU_FEATURES) == 65
    assert len(fp.WITH_BUREAU_FEATURES) == 127
    assert len(fp.BUREAU_FEATURES) == 62
    assert len(set(fp.WITH_BUREAU_FEATURES)) == 127


def _payments(spark, rows):
    full = [(10, 1, 1.0, n, due, paid_day, amt, paid) for n, amt, paid, due, paid_day in rows]
    return spark.createDataFrame(full, INSTALLMENTS_PAYMENTS)


def test_installment_features_hand_case(spark):
    rows = [(1, 100.0, 60.0, -90.0, -95.0), (1, 100.0, 40.0, -90.0, -85.0), (2, 100.0, 70.0, -60.0, -60.0),
            (3, 100.0, None, -30.0, None), (4, None, 50.0, -10.0, -5.0)]
    out = fp.installment_features(_payments(spark, rows)).collect()
    assert [(r.AMT_PAYMENT, r.LATE_PAY, r.AMT_MISS) for r in out] == [(170.0, 1, 2)]


def test_installment_nan_payment_counts_as_unpaid(spark):
    rows = [(1, 100.0, float("nan"), -30.0, None), (1, 100.0, 100.0, -30.0, -40.0)]
    out = fp.installment_features(_payments(spark, rows)).collect()
    assert [(r.AMT_PAYMENT, r.LATE_PAY, r.AMT_MISS) for r in out] == [(100.0, 0, 0)]


def test_balance_features(spark):
    statuses = ["0", "1", "5", "C", "X", None, " 1", "1 ", "6"]
    df = spark.createDataFrame([(7, -i, s) for i, s in enumerate(statuses)], BUREAU_BALANCE)
    assert [(r.SK_ID_BUREAU, r.BAD_STATUS_COUNT) for r in fp.balance_features(df).collect()] == [(7, 2)]


def test_previous_features_mode_fill(spark):
    rows = [
        (1, 9, None, 10.0, 100.0, 120.0, None, "Y", 1, "Approved", -5, "POS"),
        (2, 9, "Cash loans", 0.0, 50.0, 50.0, None, "Y", 1, "Refused", -5, "POS"),
        (3, 9, "Cash loans", 20.0, 80.0, 60.0, None, "Y", 1, "Approved", -5, "Cash"),
        (4, 9, "Cash loans", 20.0, 80.0, 60.0, None, "N", 1, "Approved", -5, None),
    ]
    out = fp.previous_features(spark.createDataFrame(rows, PREVIOUS_APPLICATION)).collect()[0]
    assert math.isclose(out.NAME_CONTRACT_TYPE_POS_mean, 1 / 3)
    assert math.isclose(out.NAME_CONTRACT_TYPE_Cash_loans_mean, 2 / 3)
    assert out.CREDIT_TO_ANNUITY_RATIO_max == 12.0
    assert out.PREV_REFUSED_COUNT_mean == 1.0 and out.PREV_APPROVED_COUNT_mean == 2.0
    assert out.SK_ID_PREV_nunique == 3


def test_bureau_features_active_without_history(spark):
    bureau = spark.createDataFrame(
        [(1, 5, "Active", "currency 1", -10, 0, None, None, 0, 100.0, None, 0.0, "Credit card"),
         (2, 6, "Closed", "currency 1", -10, 3, None, None, 1, 100.0, 5.0, 0.0, "Car loan")],
        BUREAU,
    )
    balance = spark.createDataFrame([(2, 0, "1")], BUREAU_BALANCE)
    out = fp.bureau_features(bureau, balance).collect()
    assert len(out) == 1 and out[0].SK_ID_CURR == 5
    r = out[0]
    assert r.AMT_CREDIT_SUM_DEBT_sum_active == 0.0 and r.AMT_CREDIT_SUM_DEBT_max_active is None
    assert r.BAD_STATUS_COUNT_mean_active is None and r.CREDIT_TYPE_Credit_card_mean_active == 1.0
    assert all(r[c] is None for c in fp.BUREAU_FEATURES if c.endswith("_closed"))


def _request(spark, payloads):
    from datetime import datetime, timedelta

    base = datetime(2026, 1, 5, 12, 0, 0)
    rows = [(rid, base, base + timedelta(seconds=i), "web", p) for i, (rid, p) in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id string, sent_at timestamp, received_at timestamp, channel string, payload string")


def _valid_payload(**over):
    # A made-up request with every field present.
    p = {f: 1.0 for f in rq.NUMERIC_FIELDS}
    p.update({f: "x" for f in rq.TEXT_FIELDS})
    p.update(over)
    return json.dumps(p)


def test_parse_requests_reasons(spark):
    payloads = [
        ("a", _valid_payload(AMT_INCOME_TOTAL=" 1234.5 ")),
        ("b", '{"truncated": '),
        ("c", json.dumps({k: v for k, v in json.loads(_valid_payload()).items() if k != "LATE_PAY"})),
        ("d", _valid_payload(AMT_CREDIT="12,5")),
        ("e", _valid_payload(NAME_PORTFOLIO=3)),
        ("f", _valid_payload(AMT_CREDIT=None)),
        ("g", _valid_payload(NAME_PORTFOLIO="POS ", extra="long free text")),
        ("a", _valid_payload(AMT_INCOME_TOTAL="redelivered")),
        ("h", "[1, 2]"),
        ("i", _valid_payload() + " x"),
        ("j", _valid_payload() + "] x"),
        ("k", _valid_payload() + ", {}"),
        ("l", _valid_payload().replace("1.0", "1e400", 1)),
    ]
    out = {r.request_id: r for r in rq.parse_requests(_request(spark, payloads)).collect()}
    assert {k: v.reject_reason for k, v in out.items()} == {
        "a": None, "b": "invalid_json", "c": "missing_field", "d": "bad_number", "e": "bad_text",
        "f": "missing_field", "g": None, "h": "invalid_json", "i": "invalid_json", "j": "invalid_json",
        "k": "invalid_json", "l": "bad_number",
    }
    assert out["a"].AMT_INCOME_TOTAL == 1234.5
    assert out["g"].NAME_PORTFOLIO == "POS "
    assert out["d"].AMT_INCOME_TOTAL is None


def test_confusion_label_auc(spark):
    rows = [(1.0, 1.0)] * 2 + [(1.0, 0.0)] + [(0.0, 0.0)] * 3 + [(0.0, 1.0)]
    out = md.confusion(spark.createDataFrame(rows, "label double, prediction double")).collect()[0]
    assert (out.tp, out.fn, out.tn, out.fp) == (2, 1, 3, 1)
    assert math.isclose(out.auc_label, (2 / 3 + 3 / 4) / 2)


def test_request_features_worked_example(spark):
    """One hand-entered applicant taken through the scoring features."""
    from creditflow.operators.encoding import literal_table
    from creditflow.plans.scoring import request_features
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    # A made-up applicant in request form.
    fields = {
        "with_previous": 1, "CNT_CHILDREN": 3, "AMT_INCOME_TOTAL": 90000.5, "DAYS_BIRTH": -15000,
        "DAYS_EMPLOYED": -700, "EXT_SOURCE2": 0.25, "EXT_SOURCE3": 0.75, "DEF_60_CNT_SOCIAL_CIRCLE": 2,
        "AMT_REQ_CREDIT_BUREAU_DAY": 1, "AMT_REQ_CREDIT_BUREAU_YEAR": 4,
        "ORGANIZATION_TYPE_TEXT": "School", "NAME_INCOME_TYPE": "State servant",
        "OCCUPATION_TYPE": "Managers", "NAME_CONTRACT_TYPE": "Cash loans", "NAME_PORTFOLIO": "Cards",
        "NAME_CONTRACT_STATUS": "Refused", "CURR_AMT_ANNUITY": 2500.9, "CURR_AMT_CREDIT": 50000.4,
        "AMT_CREDIT": 60000, "AMT_ANNUITY_min": 1000, "AMT_ANNUITY_max": 4000, "AMT_ANNUITY_mean": 2000.7,
        "APPLICATION_CREDIT_DIFF_min": -500, "APPLICATION_CREDIT_DIFF_max": 800,
        "APPLICATION_CREDIT_DIFF_mean": 100, "PREV_REFUSED_COUNT": 5, "PREV_APPROVED_COUNT": 1,
        "AMT_PAYMENT": 33000, "LATE_PAY": 6, "AMT_MISS": 7,
    }
    parsed = rq.parse_requests(_request(spark, [("x", json.dumps(fields))]))
    schema = StructType([StructField("ORGANIZATION_TYPE_TEXT", StringType()), StructField("ORGANIZATION_TYPE", LongType(), False)])
    dictionary = literal_table(spark, [("School", 9)], schema)
    row = request_features(parsed, dictionary).collect()[0]
    assert row.ANNUITY_OVER_CREDIT_RATIO == 0.05
    assert row.CREDIT_TO_ANNUITY_RATIO_mean == 30
    assert row.CREDIT_TO_ANNUITY_RATIO_max == 15
    assert row.ORGANIZATION_TYPE == 9.0
    indicators = [c for c in fp.NO_BUREAU_FEATURES if c.startswith(("NAME_", "OCCUPATION_"))]
    assert sorted(c for c in indicators if row[c] == 1.0) == [
        "NAME_CONTRACT_STATUS_Refused_mean", "NAME_CONTRACT_TYPE_Cash_loans_mean",
        "NAME_INCOME_TYPE_State_servant", "NAME_PORTFOLIO_Cards_mean", "OCCUPATION_TYPE_Managers",
    ]


def test_blocks_survive_repartitioning_and_joins_add_no_rows(spark, data_root):
    import os

    from creditflow.sources.tables import read_tables

    tables = read_tables(spark, os.path.join(data_root, "sf0.001"))
    shuffled = {name: df.repartition(5).orderBy(F.rand(3)) for name, df in tables.items()}
    for build in (fp.installment_features, fp.previous_features):
        source = "installments_payments" if build is fp.installment_features else "previous_application"
        a = sorted(tuple(r) for r in build(tables[source]).collect())
        b = sorted(tuple(r) for r in build(shuffled[source]).collect())
        assert len(a) == len(b)
        for ra, rb in zip(a, b):
            # Double sums may differ in the last bit with the addition order.
            for x, y in zip(ra, rb):
                assert (x is None and y is None) or x == y or math.isclose(x, y, rel_tol=1e-12)
    joined = fp.join_feature_blocks(fp.feature_blocks(tables))
    assert joined.count() == tables["application"].count()
    segments = {r.segment: r["count"] for r in joined.groupBy("segment").count().collect()}
    assert sum(segments.values()) == tables["application"].count()
