"""Jobs that retrain, and every query that trains or writes, with few boosting rounds on small tables."""

import math
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from upshot import queries
from upshot.learners import base
from upshot.sources.schemas import Roles
from upshot.sources.tables import read_table

ROLES = Roles(features=("f0", "f1"), skewed=("f1",))


@pytest.fixture(scope="module")
def units(spark):
    """Units exposed in three months; some values of the last one lie below all earlier ones."""
    start = datetime(2026, 1, 31, 12)
    rows = [(i, float(i % 11), float(i % 7) - (50 if i > 590 else 0), i % 2, int(i % 5 == 0 or i % 2 and i % 11 > 7), 0, start + timedelta(hours=i // 4 * 6)) for i in range(600)]
    return spark.createDataFrame(rows, "unit_id long, f0 double, f1 double, treatment int, visit int, conversion int, exposed_at timestamp").repartition(3)


@pytest.mark.parametrize("name", [ "propensity_score", "response_model"])
def test_every_clean_unit_gets_a_finite_score(spark, small_dir, name):
    out = getattr(queries, name)(spark, small_dir)
    score = F.col(out.columns[1])
    assert out.where(score.isNotNull() & ~F.isnan(score) & (F.abs(score) <= 1.5)).select("unit_id").distinct().count() == queries.clean_trials(spark, small_dir).count()


@pytest.mark.parametrize("name, step", [("propensity_overlap", "UDF(")])
def test_splits_and_holdout_scores_are_not_computed_again(spark, small_dir, name, step):
    assert step not in getattr(queries, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["response_model"])
def test_queries_train_on_vectors_in_few_partitions(spark, small_dir, monkeypatch, name):
    cached = []

    def frame(df, *args, make=base.training_frame, **kw):
        cached.append(("f0" in df.columns, kw["layout"](1_250_000) if "layout" in kw else None))
        return make(df, *args, **kw)

    monkeypatch.setattr(base, "training_frame", frame)
    getattr(queries, name)(spark, small_dir)
    assert cached == [(False, 12)]
