"""Hand-worked results on ten units, following the metric and policy formulas."""

import math

import pytest
from upshot.operators import diagnostics

SCORE = [1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
TREAT = [1, 1, 1, 0, 1, 0, 1, 0, 0, 1]
VISIT = [1, 1, 0, 0, 1, 1, 0, 0, 1, 1]


@pytest.fixture()
def ten(spark):
    rows = [(i + 1, SCORE[i], TREAT[i], VISIT[i], 0) for i in range(10)]
    return spark.createDataFrame(rows, "unit_id long, score double, treatment int, visit int, conversion int") \
        .withColumn("model", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("m"))


def test_class_weight_and_ate(ten):
    w = {r["outcome"]: r["weight"] for r in diagnostics.class_weights(ten).collect()}
    assert w["visit"] == pytest.approx(4 / 6)
    assert diagnostics.empirical_ate(ten).first()["ate"] == pytest.approx(4 / 6 - 2 / 4)


def test_quantile_buckets_on_ids(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 11)], "unit_id long, f0 double")
    out = diagnostics.quantile_buckets(df, features=["f0"]).orderBy("unit_id").collect()
    assert [r["bucket"] for r in out] == [1, 1, 1, 2, 2, 3, 3, 4, 4, 4]


def test_split_sink_round_trip(spark, scratch):
    from upshot.sources.splits import read_split, write_splits
    df = spark.createDataFrame([(1, "train", 0.5), (2, "test", 1.5), (3, "test", 2.5)],
                               "unit_id long, split string, f0 double")
    write_splits(df, f"{scratch}/s", ["unit_id", "f0"])
    got = sorted(r["unit_id"] for r in read_split(spark, f"{scratch}/s", "test", ["unit_id", "f0"]).collect())
    assert got == [2, 3]
    assert read_split(spark, f"{scratch}/s", "val", ["unit_id"]).count() == 0
