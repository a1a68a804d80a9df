"""Replayed results, drift, rescoring and budgets against plain versions on rows made up for the tests."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from upshot.operators import monitoring
from upshot.sources.schemas import FEATURES, TRIALS_SCHEMA

MONDAY = datetime(2026, 3, 9)


def _trials(spark, rows):
    """Exposure records from (unit, test, treatment, visit, days after the first Monday)."""
    full = [(unit, test, *[1.0] * 12, t, y, 0, MONDAY, MONDAY + timedelta(days=day), "file") for unit, test, t, y, day in rows]
    return spark.createDataFrame(full, TRIALS_SCHEMA)


def test_each_week_shows_what_was_loaded_before_it(spark):
    rows = [(1, 7, 1, 1, 0), (2, 7, 0, 0, 1), (2, 7, 0, 0, 1), (2, 7, 0, 1, 8), (3, 7, 1, 0, 2), (3, 7, None, 0, 15), (4, 8, 0, 1, 1), (4, 7, 0, 0, 22)]
    found = {(r.test_id, (r.as_of - MONDAY).days): (r.n_treated, r.n_control, r.ate) for r in monitoring.results_as_known(_trials(spark, rows)).collect()}
    # A record loaded on a Monday at midnight is known a week later only; unit 3 is withdrawn, unit 4 changes its test.
    assert found == {(7, 7): (2, 1, 0.5), (7, 14): (2, 1, -0.5), (7, 21): (1, 1, 0.0), (7, 28): (1, 2, 0.5), (8, 7): (0, 1, None)}


def test_replay_of_nothing_is_empty(spark):
    assert monitoring.results_as_known(_trials(spark, [])).count() == 0


def test_gap_is_the_two_sample_statistic(spark):
    rng = np.random.default_rng(3)
    early, late = np.round(rng.normal(0, 1, 300), 1), np.round(rng.normal(0.4, 1, 170), 1)
    rows = [("a", float(v), False) for v in early] + [("a", float(v), True) for v in late] + [("b", 1.0, False)] * 5
    found = {r.g: r for r in monitoring.distribution_gap(spark.createDataFrame(rows, "g string, v double, late boolean"), ["g"], "v", "late").collect()}
    plain = max(abs((early <= v).mean() - (late <= v).mean()) for v in np.concatenate([early, late]))
    assert (found["a"].n_early, found["a"].n_late, found["a"].shift) == (300, 170, pytest.approx(plain, rel=1e-12))
    assert (found["b"].n_early, found["b"].n_late, found["b"].shift) == (5, 0, None)


def _rescored(spark, model, pairs):
    rows = [(i, model, score, MONDAY + timedelta(days=k)) for i, scores in enumerate(pairs) for k, score in enumerate(scores)]
    return spark.createDataFrame(rows, "unit_id bigint, model string, score double, scored_at timestamp")


def test_rank_correlation_of_rescored_units(spark):
    rng = np.random.default_rng(5)
    old, new = np.round(rng.normal(0, 1, 200), 1), np.round(rng.normal(0, 1, 200), 1)
    scores = _rescored(spark, "ties", [(9.0, a, b) for a, b in zip(old.tolist(), new.tolist())] + [(None, 1.0), (1.0, float("nan")), (2.0,)])
    scores = scores.unionByName(_rescored(spark, "kept", [(float(i), float(i) ** 3) for i in range(50)]))
    scores = scores.unionByName(_rescored(spark, "flat", [(1.0, float(i)) for i in range(5)])).unionByName(_rescored(spark, "once", [(1.0,)]))
    found = {r.model: (r.n_rescored, r.n_compared, r.rank_correlation) for r in monitoring.rescore_stability(scores).collect()}
    ranks = [[(x < v).sum() + ((x == v).sum() + 1) / 2 for v in x] for x in (old, new)]
    assert found["ties"] == (202, 200, pytest.approx(np.corrcoef(*ranks)[0, 1]))
    assert found["kept"] == (50, 50, 1.0) and found["flat"] == (5, 5, None) and found["once"] == (0, 0, None)


def test_drift_halves_the_weeks_of_each_test(spark):
    rows = [(i, 1, *[float(i)] * 12, 1, 0, 0, MONDAY + timedelta(days=i), MONDAY, "f") for i in range(21)]
    found = monitoring.feature_drift(spark.createDataFrame(rows, TRIALS_SCHEMA)).collect()
    # Weeks 0 to 2: only week 2 lies in the later half, and its values are all higher.
    assert {r.feature for r in found} == set(FEATURES) and {(r.n_early, r.n_late, r.shift) for r in found} == {(14, 7, 1.0)}
