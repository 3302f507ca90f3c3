"""Tables built for model training carry no value derived from the label:
relabelling applicants leaves every feature unchanged."""

import os

from pyspark.sql import functions as F

from creditflow.plans import features as fp
from creditflow.sources.tables import read_tables


def _rows(table, feats):
    return sorted(tuple([r["SK_ID_CURR"]] + [r[c] for c in feats]) for r in table.select("SK_ID_CURR", *feats).collect())


def test_label_free_tables_ignore_the_label(spark, data_root):
    tables = read_tables(spark, os.path.join(data_root, "sf0.001"))
    flipped = dict(tables)
    # Labels from an unrelated rule, so the label classes group other rows.
    flipped["application"] = tables["application"].withColumn("TARGET", (F.col("SK_ID_CURR") % 2).cast("int"))
    a = fp.training_tables(tables, label_fill=False)
    b = fp.training_tables(flipped, label_fill=False)
    assert _rows(a.no_bureau, fp.NO_BUREAU_FEATURES) == _rows(b.no_bureau, fp.NO_BUREAU_FEATURES)
    assert _rows(a.with_bureau, fp.WITH_BUREAU_FEATURES) == _rows(b.with_bureau, fp.WITH_BUREAU_FEATURES)


def test_label_filled_tables_do_depend_on_the_label(spark, data_root):
    tables = read_tables(spark, os.path.join(data_root, "sf0.001"))
    flipped = dict(tables)
    # Labels from an unrelated rule, so the label classes group other rows.
    flipped["application"] = tables["application"].withColumn("TARGET", (F.col("SK_ID_CURR") % 2).cast("int"))
    a = fp.training_tables(tables, label_fill=True)
    b = fp.training_tables(flipped, label_fill=True)
    assert _rows(a.no_bureau, fp.NO_BUREAU_FEATURES) != _rows(b.no_bureau, fp.NO_BUREAU_FEATURES)
