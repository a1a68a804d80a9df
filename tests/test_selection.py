"""Order statistics and Qini bins against plain sorts, with heavy ties and nulls."""

import math
import random

import pytest

from upshot.operators import diagnostics, ranking
from upshot.sources.schemas import Roles


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    scores = [None, 0.0, 0.5, 0.5, 0.5, 0.9]
    return [(i, rng.choice("ab"), rng.choice([*scores, rng.random()]), rng.choice([0, 1, 1]), int(rng.random() < 0.3)) for i in rng.sample(range(10**6), 4000)]


def plain_gains(rows, n_bins):
    ordered = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    step, gains = len(rows) // n_bins, []
    for k in range(n_bins + 1):
        top = ordered[: k * step]
        treated, control = ([r[4] for r in top if r[3] == arm] for arm in (1, 0))
        gains.append((sum(treated) / len(treated) - sum(control) / len(control)) * len(treated) if treated and control else 0.0)
    return gains


def test_buckets_and_quartiles_match_a_plain_sort(spark, rows):
    frame = spark.createDataFrame(rows, "unit_id long, model string, f0 double, treatment int, visit int").selectExpr("*", "visit as conversion", "cast(null as double) as f1")
    ordered = sorted((r for r in rows if r[2] is not None), key=lambda r: (r[2], r[0]))
    expected = {r[0]: max(1, math.ceil(4 * i / (len(ordered) - 1))) for i, r in enumerate(ordered)}
    found = diagnostics.quantile_buckets(frame, Roles(), features=["f0", "f1"]).collect()
    assert {r.unit_id: r.bucket for r in found} == expected and len(found) == len(expected)
    for row in diagnostics.covariate_balance(frame, Roles(), ["f0"]).collect():
        values = [r[2] for r in ordered if r[3] == row.treatment]
        at = 0.75 * (len(values) - 1)
        low, high = values[math.floor(at)], values[math.ceil(at)]
        assert row.n == len(values) and row.q3 == pytest.approx(low + (at - math.floor(at)) * (high - low))


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_boundaries_inside_tied_blocks(spark, id_type):
    frame = spark.range(1, 1001).selectExpr(f"cast((id * 7919) % 1009 as {id_type}) as unit_id", "if(id < 900, 1.5, 2.5) as f0")
    ordered = sorted((row.f0, row.unit_id) for row in frame.collect())
    found = diagnostics.bucket_boundaries(frame, ["f0"])
    assert found == {"f0": [ordered[(b - 1) * 999 // 4 + 1] for b in (2, 3, 4)]}


def test_few_rows_of_a_tied_block_are_sorted(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(ranking, "materialize", lambda df, keep=ranking.materialize: staged.append(keep(df)) or staged[-1])
    frame = spark.range(50_000).selectExpr("hash(id) * 4294967296 + id as unit_id", "1.0 as f0", "cast(id % 2 as double) as f1")
    buckets = diagnostics.quantile_buckets(frame, Roles(), features=["f0", "f1"]).groupBy("feature", "bucket").count().collect()
    assert len(buckets) == 8 and all(abs(row["count"] - 12_500) <= 1 for row in buckets)
    assert sum(df.count() for df in staged) < 5_000
