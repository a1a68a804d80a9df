"""Effects of each test, sharpened by the features or corrected for unequal chances of treatment.

Each report reads the units a few times, each time for sums per test and arm that are added up
map-side, so a test that holds a large share of the units costs nothing extra.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upshot.functions.expressions import rate_diff
from upshot.operators.ranking import join_small, ordered_rank
from upshot.session import materialize
from upshot.sources.schemas import Roles

#: Smallest eigenvalue of the features' correlation matrix at which their weights count as unique.
LEAST_EIGENVALUE = 1e-10


def _feature_weights(centred: DataFrame, features: list[str], outcome: str) -> np.ndarray:
    """Least-squares weights of the features from sums of centred products, one row in all."""
    columns = [*features, outcome]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = centred.agg(*[F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"s{i}_{j}") for i, j in pairs]).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums, strict=True):
        products[i, j] = products[j, i] = value
    spread = np.sqrt(np.diag(products)[:-1])
    if not spread.all():
        raise ValueError("a feature is constant within every test and arm, so its weight is not unique")
    correlation = products[:-1, :-1] / np.outer(spread, spread)
    if len(features) and np.linalg.eigvalsh(correlation)[0] < LEAST_EIGENVALUE:
        raise ValueError("some features are sums of others, so their weights are not unique")
    return np.linalg.solve(correlation, products[:-1, -1] / spread) / spread


def adjusted_effects(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Each test's effect before and after removing what the features explain of the outcome.

    All tests share one weight per feature: the least-squares fit with an intercept for each test
    and arm. Values are centred within test and arm first, which takes the place of the intercepts
    and keeps features with a large mean exact. Fails if the weights are not unique.
    """
    features, keys = list(roles.features), ["test_id", "_arm"]
    columns = ["_y", *features]
    rows = units.select("test_id", F.col(roles.treatment).alias("_arm"), F.col(roles.outcome).cast("double").alias("_y"),
                        *[F.col(f).cast("double").alias(f) for f in features])
    means = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_mean_{c}") for c in columns],
                                                *[(F.min(f) < F.max(f)).alias(f"_varies_{f}") for f in features]))
    varies = means.agg(F.count(F.lit(1)).alias("_groups"), *[F.max(f"_varies_{f}").alias(f) for f in features]).first()
    constant = [f for f in features if varies[f] is False]
    if constant:
        raise ValueError(f"constant within every test and arm, so without a unique weight: {', '.join(constant)}")
    centred = join_small(rows, means, keys).select(*keys, *[(F.col(c) - F.col(f"_mean_{c}")).alias(c) for c in columns])
    weights = _feature_weights(centred, features, "_y") if varies["_groups"] else np.zeros(len(features))

    def adjusted(prefix: str) -> Column:
        explained = [float(w) * F.col(f"{prefix}{f}") for w, f in zip(weights, features, strict=True)]
        return F.col(f"{prefix}_y") - sum(explained, F.lit(0.0))

    spreads = centred.groupBy(*keys).agg(F.var_samp("_y").alias("_var"), F.var_samp(adjusted("")).alias("_adjusted_var"))
    arms = means.join(spreads, keys).select(
        *keys, "_n", F.col("_mean__y").alias("_mean"), adjusted("_mean_").alias("_adjusted_mean"), "_var", "_adjusted_var")
    sides = [F.max(F.when(F.col("_arm") == arm, F.col(c))).alias(f"{c}{arm}") for arm in (1, 0)
             for c in ("_n", "_mean", "_adjusted_mean", "_var", "_adjusted_var")]

    def error(var: str) -> Column:
        return F.sqrt(F.col(f"{var}1") / F.col("_n1") + F.col(f"{var}0") / F.col("_n0"))

    return arms.groupBy("test_id").agg(*sides).select(
        "test_id", F.coalesce("_n1", F.lit(0)).cast("bigint").alias("n_treated"), F.coalesce("_n0", F.lit(0)).cast("bigint").alias("n_control"),
        (F.col("_mean1") - F.col("_mean0")).alias("ate"), error("_var").alias("std_error"),
        (F.col("_adjusted_mean1") - F.col("_adjusted_mean0")).alias("adjusted_ate"), error("_adjusted_var").alias("adjusted_std_error"))


def reweighted_effects(units: DataFrame, propensities: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Each test's effect with units weighted by the inverse chance of the arm they are in.

    A unit's latest propensity counts, if it lies strictly between 0 and 1. ``low`` and ``high``
    bound the propensities that occur in both arms; the effect uses only units between them.
    """
    latest = propensities.groupBy("unit_id").agg(F.max_by("propensity", "estimated_at").alias("_e"))
    facts = units.select(F.col(roles.id_col).alias("unit_id"), "test_id", (F.col(roles.treatment) == 1).alias("_treated"), F.col(roles.outcome).alias("_y"))
    e, treated = F.col("_e"), F.col("_treated")
    joined = materialize(facts.join(latest, "unit_id", "left").select("test_id", "_treated", "_y", F.when((e > 0) & (e < 1), e).alias("_e")))
    ends = {"_min1": F.min(F.when(treated, e)), "_min0": F.min(F.when(~treated, e)), "_max1": F.max(F.when(treated, e)), "_max0": F.max(F.when(~treated, e))}
    tests = joined.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("n_units"), F.count_if(e.isNull()).alias("n_unusable"),
        F.avg(F.when(e.isNotNull(), treated.cast("int"))).alias("treated_share"), F.avg(e).alias("mean_propensity"), *[c.alias(k) for k, c in ends.items()])
    both = F.col("_min1").isNotNull() & F.col("_min0").isNotNull()
    tests = materialize(tests.withColumns({"low": F.when(both, F.greatest("_min1", "_min0")), "high": F.when(both, F.least("_max1", "_max0"))}).drop(*ends))
    inside = e.between(F.col("low"), F.col("high"))
    chance = {"1": (treated, e), "0": (~treated, 1 - e)}
    sums = [F.sum(F.when(inside & arm, top / p)).alias(f"{name}{i}") for i, (arm, p) in chance.items() for name, top in (("_visits", F.col("_y")), ("_weight", F.lit(1.0)))]
    weighed = join_small(joined.where(e.isNotNull()), tests.select("test_id", "low", "high"), ["test_id"]).groupBy("test_id").agg(F.count_if(~inside).alias("n_outside"), *sums)
    return tests.join(weighed, "test_id", "left").select(
        "test_id", "n_units", "n_unusable", "treated_share", "mean_propensity", "low", "high", F.when(F.col("low").isNotNull(), F.col("n_outside")).alias("n_outside"),
        (F.try_divide("_visits1", "_weight1") - F.try_divide("_visits0", "_weight0")).alias("ate"))


def score_decile_uplift(aligned: DataFrame, n_groups: int = 10) -> DataFrame:
    """Mean score and observed uplift in each tenth of a model's ranking, the highest scores first.

    Ties are broken by unit id, so the tenths differ by at most one unit.
    """
    sizes = materialize(aligned.groupBy("model").agg(F.count(F.lit(1)).alias("_size")))
    ranked = ordered_rank(aligned.select("model", "unit_id", "score", "treatment", "visit"), [F.desc("score"), F.asc("unit_id")], ["model"], "_rank")
    placed = join_small(ranked, sizes, ["model"]).withColumn("decile", (F.expr(f"{n_groups} * (_rank - 1) div _size") + 1).cast("int"))
    treated, y = F.col("treatment") == 1, F.col("visit")
    found = placed.groupBy("model", "decile").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(treated).alias("n_treated"), F.avg("score").alias("mean_score"),
        F.sum(F.when(treated, y)).alias("_y1"), F.sum(F.when(~treated, y)).alias("_y0"))
    uplift = rate_diff(F.col("_y1"), F.col("n_treated"), F.col("_y0"), F.col("n") - F.col("n_treated"))
    return found.select("model", "decile", "n", "n_treated", "mean_score", uplift.alias("uplift"))
