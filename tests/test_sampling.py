"""Exact split sizes, disjoint and complete splits, membership independent of layout."""

import math


from upshot.operators import sampling
from upshot.sources.schemas import Roles


def _units(spark, n=4000):
    rows = [(i * 7 + 3, int(i % 7 != 0), int(i % 19 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "unit_id long, treatment int, visit int")


def test_largest_remainder_ties_go_first():
    assert sampling.largest_remainder(3, [1, 1, 1, 1]) == [1, 1, 1, 0]
    assert sum(sampling.largest_remainder(801, [3500, 300, 150, 50])) == 801


def test_stratified_split_quotas_and_layout(spark):
    u = _units(spark)
    a = sampling.stratified_split(u, Roles()).toPandas()
    b = sampling.stratified_split(u.repartition(5, "visit"), Roles()).toPandas()
    assert len(a) == 4000 and a["unit_id"].is_unique
    n_test, n_val = sampling.split_counts(4000, 0.2, 0.1)
    assert (a["split"] == "test").sum() == n_test and (a["split"] == "val").sum() == n_val
    m = a.merge(b, on="unit_id")
    assert (m["split_x"] == m["split_y"]).all()
    # each stratum's test share follows its size
    for (t, v), grp in a.groupby(["treatment", "visit"]):
        assert abs((grp["split"] == "test").sum() - n_test * len(grp) / 4000) < 1


def test_subsample_exact_and_seeded(spark):
    u = _units(spark)
    s1 = {r["unit_id"] for r in sampling.subsample(u, 1000, 42).collect()}
    s2 = {r["unit_id"] for r in sampling.subsample(u.repartition(7), 1000, 42).collect()}
    s3 = {r["unit_id"] for r in sampling.subsample(u, 1000, 7).collect()}
    assert len(s1) == 1000 and s1 == s2 and s1 != s3
    assert sampling.subsample(u, 5000, 42).count() == 4000


def test_holdout_count(spark):
    u = _units(spark, 1001)
    out = sampling.holdout_split(u).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in out}
    assert counts["test"] == math.ceil(0.2 * 1001) and counts["train"] == 1001 - counts["test"]


def test_folds_cover_both(spark):
    folds = sampling.hash_folds(_units(spark, 500)).groupBy("fold").count().collect()
    assert {r["fold"] for r in folds} == {1, 2}
