"""The preparation job's laws: fixed split counts, train minima at ln 2, repeatable output."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_to_pandas
from upshot.operators import cleaning, sampling
from upshot.plans import prepare
from upshot.sources import tables


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    import tempfile
    out = tempfile.mkdtemp(prefix="upshot-prepare-")
    roles = tables.read_roles(spark, small_dir)
    prepare.prepare_experiment(spark, cleaning.clean_trials(tables.load_trials(spark, small_dir, roles), roles), roles, out)
    return out, roles


def test_split_counts_follow_the_quotas(spark, small_dir, prepared):
    out, roles = prepared
    rows = prepare.read_prepared(spark, out, roles)
    n = rows.count()
    n_test, n_val = sampling.split_counts(n, 0.2, 0.1)
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert counts["test"] == n_test and counts["val"] == n_val and counts["train"] == n - n_test - n_val
    clean = cleaning.clean_trials(tables.load_trials(spark, small_dir, roles), roles)
    assert n == clean.count() and rows.select("unit_id").distinct().count() == n


def test_shifted_train_minimum_is_ln2(spark, prepared):
    out, roles = prepared
    shifts = prepare.load_shift_model(out).shifts
    train = prepare.read_split(spark, out, "train", roles)
    mins = train.agg(*[F.min(f).alias(f) for f in shifts]).first()
    for f, c in shifts.items():
        if c > 0:
            assert mins[f] == pytest.approx(math.log(2))


def test_values_below_the_train_range_are_written_as_they_are_and_raised_for_models(spark, scratch):
    low = {0: 3.0, 1: -2.0, 2: -50.0}
    rows = [(i, *[float(low.get(i % 40, i % 7))] * 12, i % 2, int(i % 3 == 0), 0) for i in range(400)]
    roles = tables.Roles()
    units = spark.createDataFrame(rows, f"unit_id long, {', '.join(f'{f} double' for f in roles.features)}, treatment int, visit int, conversion int")
    # Made-up outliers only outside the train split, whose membership depends on ids alone.
    split = sampling.stratified_split(units, roles)
    units = split.withColumns({f: F.when((F.col("split") == "train") & (F.col(f) < -2), -2.0).otherwise(F.col(f)) for f in roles.features})
    if units.where("split = 'train' and f1 = -2").isEmpty() or units.where("f1 = -50").isEmpty():
        pytest.fail("the made-up rows miss a case")
    prepare.prepare_experiment(spark, units.drop("split"), roles, scratch)
    shift = prepare.load_shift_model(scratch).shifts["f1"]
    raw = {r.unit_id: r.f1 for r in units.collect()}
    for r in prepare.read_prepared(spark, scratch, roles).collect():
        x = 1 + raw[r.unit_id] + shift
        assert r.f1 == (pytest.approx(math.log(x)) if x > 0 else None)
    for name in prepare.SPLITS:
        assert prepare.read_model_split(spark, scratch, name, roles).where(f"f1 is null or f1 < {math.log(2) - 1e-9}").isEmpty()


def test_class_weights_file_reads_back(spark, prepared):
    out, roles = prepared
    w = prepare.read_class_weights(spark, f"{out}/class_weights").collect()
    assert {r["outcome"] for r in w} == {"visit", "conversion"}
    assert all(r["weight"] is None or r["weight"] == pytest.approx(r["negatives"] / r["positives"]) for r in w)


def test_rerun_gives_the_same_output(spark, small_dir, prepared):
    out, roles = prepared
    before = spark_to_pandas(prepare.read_prepared(spark, out, roles))
    prepare.prepare_experiment(spark, cleaning.clean_trials(tables.load_trials(spark, small_dir, roles), roles), roles, out)
    after = spark_to_pandas(prepare.read_prepared(spark, out, roles))
    assert_same_rows(after, before, rel=0, abs_tol=0)
