"""Adjusted, reweighted and ranked effects against plain versions on rows made up for the tests."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from upshot.operators import effects
from upshot.sources.schemas import Roles

DAY = datetime(2026, 3, 9)
ROLES = Roles(features=("f0", "f1", "f2"))


def _units(spark, rows):
    return spark.createDataFrame(rows, "unit_id long, test_id long, treatment int, visit int, f0 double, f1 double, f2 double")


def _random_units(n=900):
    rng = np.random.default_rng(11)
    x = rng.normal(0, 1, (n, 3)) + [0, 5, -2]
    test, arm = rng.integers(1, 4, n), rng.integers(0, 2, n)
    visit = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(0, 1, n) + 0.3 * arm > 3).astype(int)
    return [(i, int(test[i]), int(arm[i]), int(visit[i]), *map(float, x[i])) for i in range(n)]


def test_adjustment_is_the_least_squares_fit(spark):
    rows = _random_units() + [(1000, 9, 1, 1, 0.0, 0.0, 0.0), (1001, 10, 1, 0, 1.0, 1.0, 1.0), (1002, 10, 0, 0, 1.0, 2.0, 1.0)]
    found = {r.test_id: r for r in effects.adjusted_effects(_units(spark, rows), ROLES).collect()}
    table = np.array([r[1:] for r in rows], float)
    group = table[:, 0] * 2 + table[:, 1]
    own = (group[:, None] == np.unique(group)).astype(float)
    weights = np.linalg.lstsq(np.hstack([table[:, 3:], own]), table[:, 2], rcond=None)[0][:3]
    adjusted = table[:, 2] - table[:, 3:] @ weights
    for test in (1, 2, 3):
        arms = [(table[:, 0] == test) & (table[:, 1] == arm) for arm in (1, 0)]
        for values, ate, error in ((table[:, 2], "ate", "std_error"), (adjusted, "adjusted_ate", "adjusted_std_error")):
            a, b = (values[arm] for arm in arms)
            assert found[test][ate] == pytest.approx(a.mean() - b.mean(), abs=1e-9)
            assert found[test][error] == pytest.approx(np.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)))
        assert found[test].adjusted_std_error < found[test].std_error
    assert (found[9].n_treated, found[9].n_control, found[9].ate, found[9].adjusted_ate, found[9].std_error) == (1, 0, None, None, None)
    assert found[10].ate == 0 and found[10].std_error is None and found[10].adjusted_std_error is None


def test_adjustment_ignores_the_scale_and_needs_unique_weights(spark):
    units = _units(spark, _random_units(300))
    moved = units.withColumns({"f0": F.col("f0") * -1e4 + 1e6, "f1": F.col("f1") / 1e3})
    plain, other = ({r.test_id: r.adjusted_ate for r in effects.adjusted_effects(x, ROLES).collect()} for x in (units, moved))
    assert plain == pytest.approx(other, abs=1e-8)
    for twin in (F.lit(0.1), F.col("f0") + F.col("f1")):
        with pytest.raises(ValueError, match="unique"):
            effects.adjusted_effects(units.withColumn("f2", twin), ROLES)
    assert effects.adjusted_effects(units.limit(0), ROLES).count() == 0


def test_equal_chances_give_the_plain_difference(spark):
    units = _units(spark, [(i, 1 + i % 2, int(i % 3 > 0), int(i % 5 == 0), 0.0, 0.0, 0.0) for i in range(120)] + [(200, 3, 1, 1, 0.0, 0.0, 0.0), (201, 4, 1, 1, 0.0, 0.0, 0.0)])
    chances = [(i, 0.4, DAY) for i in range(118)] + [(0, 0.9, DAY - timedelta(days=1)), (118, float("nan"), DAY), (119, 0.4, DAY), (119, None, DAY + timedelta(days=1)), (200, 0.5, DAY), (201, 1.0, DAY), (999, 0.1, DAY)]
    found = {r.test_id: r for r in effects.reweighted_effects(units, spark.createDataFrame(chances, "unit_id long, propensity double, estimated_at timestamp")).collect()}
    for test in (1, 2):
        arms = [[i % 5 == 0 for i in range(118) if 1 + i % 2 == test and int(i % 3 > 0) == arm] for arm in (1, 0)]
        assert found[test].ate == pytest.approx(np.mean(arms[0]) - np.mean(arms[1]))
        assert (found[test].n_units, found[test].n_unusable, found[test].low, found[test].high, found[test].n_outside) == (60, 1, 0.4, 0.4, 0)
    assert (found[3].treated_share, found[3].low, found[3].n_outside, found[3].ate) == (1.0, None, None, None)
    assert (found[4].n_unusable, found[4].treated_share, found[4].mean_propensity, found[4].ate) == (1, None, None, None)


def test_tenths_of_a_ranking_differ_by_one_unit(spark):
    rows = [("a", i, float(i // 7), i % 2, int(i % 3 == 0)) for i in range(97)] + [("b", i, 0.0, 1, 1) for i in range(4)]
    found = effects.score_decile_uplift(spark.createDataFrame(rows, "model string, unit_id long, score double, treatment int, visit int")).orderBy("model", "decile").collect()
    own = [r for r in found if r.model == "a"]
    ranked = sorted(rows[:97], key=lambda r: (-r[2], r[1]))
    for r in own:
        part = [u for place, u in enumerate(ranked) if 10 * place // 97 + 1 == r.decile]
        arms = [[u[4] for u in part if u[3] == arm] for arm in (1, 0)]
        assert (r.n, r.n_treated) == (len(part), len(arms[0]))
        assert (r.mean_score, r.uplift) == (pytest.approx(np.mean([u[2] for u in part])), pytest.approx(np.mean(arms[0]) - np.mean(arms[1])))
    assert [r.decile for r in own] == list(range(1, 11)) and {r.n for r in own} == {9, 10}
    assert [(r.decile, r.n, r.uplift) for r in found if r.model == "b"] == [(1, 1, None), (3, 1, None), (6, 1, None), (8, 1, None)]
