"""Density outlines and correlations of many columns against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from upshot.operators import correlation, diagnostics, outlines
from upshot.sources.schemas import Roles


def test_outline_is_the_normal_kernel_density(spark):
    rng = np.random.default_rng(1)
    values = {("a", 0): np.append(np.round(rng.normal(0, 1, 400), 1), [30.0] * 3), ("a", 1): rng.exponential(1, 250), ("flat", 0): np.ones(9), ("one", 1): np.ones(1)}
    rows = [(name, arm, float(v)) for (name, arm), own in values.items() for v in own] + [("a", 0, None)]
    found = outlines.density_outlines(spark.createDataFrame(rows, "variable string, treatment int, value double")).orderBy("point").collect()
    assert {(r.variable, r.treatment) for r in found} == {("a", 0), ("a", 1)}
    for arm in (0, 1):
        v, own = values["a", arm], [r for r in found if r.treatment == arm]
        h = v.std(ddof=1) * len(v) ** -0.2
        x, density = np.array([r.x for r in own]), np.array([r.density for r in own])
        plain = np.exp(-(((x[:, None] - v) / h) ** 2) / 2).mean(axis=1) / h / np.sqrt(2 * np.pi)
        assert x[0] == pytest.approx(v.min() - 3 * h) and x[-2] < v.max() + 3 * h <= x[-1] + 1e-9 and np.diff(x) == pytest.approx(h / 2)
        assert np.abs(density - plain).max() < 0.005 * plain.max() and density.sum() * h / 2 == pytest.approx(1, abs=0.01)


def test_unusable_probabilities_are_left_out(spark):
    rows = [(1, 0.5, 1), (1, 1.0, 2), (2, None, 1), (3, float("nan"), 1), (4, 0.2, 1), (4, 0.3, 3)]
    found = outlines.usable_propensities(spark.createDataFrame(rows, "unit_id long, propensity double, estimated_at int")).collect()
    assert [tuple(r) for r in found] == [(4, 0.3)]


def test_wide_tables_correlate_in_blocks(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(1000, 1, (60, 2000))
    data[:, 7] = 3.0
    data[:, 9] = -data[:, 8]
    rows = spark.createDataFrame([(own.tolist(),) for own in data], "values array<double>").repartition(3)
    found = correlation.pairwise_correlation(rows, [f"c{i}" for i in range(2000)])
    assert found.count() == 2000 * 1999 // 2 and found.where("r is null").count() == 1999
    plain = np.corrcoef(data[:, [0, 5, 8, 9, 1999]].T)
    few = {(r.feature_a, r.feature_b): r.r for r in found.where("feature_a in ('c0', 'c8') and feature_b in ('c5', 'c9', 'c1999')").collect()}
    assert few["c0", "c5"] == pytest.approx(plain[0, 1]) and few["c8", "c9"] == pytest.approx(-1) and few["c8", "c1999"] == pytest.approx(plain[2, 4])


def test_blocks_equal_the_plain_correlation_of_features(spark, small_dir):
    features = list(Roles().features)
    units = spark.read.parquet(f"{small_dir}/trials.parquet").dropna(subset=features)
    plain = {(r.feature_a, r.feature_b): r.r for r in diagnostics.feature_correlation(units).collect()}
    found = correlation.pairwise_correlation(units.select(F.array(*features).alias("values")), features).collect()
    assert {(r.feature_a, r.feature_b): pytest.approx(r.r) for r in found} == plain
    assert correlation.pairwise_correlation(units.limit(0).select(F.array(*features).alias("values")), features).count() == 0


def test_interactions_of_ranks(spark):
    rng = np.random.default_rng(3)
    data = np.round(rng.normal(0, 1, (500, 3)), 1)
    data[:, 2] = np.exp(data[:, 0]) + 0.01 * rng.normal(size=500)
    data[:200, 1] = 0.0
    units = spark.createDataFrame([(i, *map(float, own)) for i, own in enumerate(data)], "unit_id long, f0 double, f1 double, f2 double")
    found = {(r.term_a, r.term_b): r.r for r in correlation.redundant_interactions(units, Roles(features=("f0", "f1", "f2"))).collect()}
    ranks = np.array([[(own < v).sum() + ((own == v).sum() + 1) / 2 for v in own] for own in data.T])
    u = dict(zip(("f0", "f1", "f2"), (ranks - 250.5) / 500))
    terms = [(a,) for a in u] + [(a, b) for a in u for b in u if a <= b] + [(a, b, c) for a in u for b in u for c in u if a <= b <= c]
    columns = {"*".join(t): np.prod([u[f] for f in t], axis=0) for t in terms}
    plain = {(a, b): r for a in columns for b in columns if a < b and abs(r := np.corrcoef(columns[a], columns[b])[0, 1]) >= 0.5}
    assert found == {pair: pytest.approx(r) for pair, r in plain.items()}
