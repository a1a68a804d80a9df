"""Experiment diagnostics: arm summaries, balance, overlap of features, correlations.

Most are one aggregation pass with conditional aggregates (partial aggregation on the
map side, so a hot test or arm costs nothing extra), reshaped into long tables with
``inline``. Exact quantiles and equal-frequency buckets use the distributed rank.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upshot.functions.expressions import rate_diff, ratio
from upshot.operators.selection import Bracket, by_position, feature_values, rows_at_ranks, values_at_ranks
from upshot.sources.schemas import Roles

GROUPS = ("overall", "treated", "control")


def _arm_aggs(roles: Roles) -> list[Column]:
    t = F.col(roles.treatment)
    aggs = []
    for label, cond in (("overall", F.lit(True)), ("treated", t == 1), ("control", t == 0)):
        aggs.append(F.count_if(cond).alias(f"n_{label}"))
        for c in roles.binary:
            aggs.append(F.sum(F.when(cond, F.col(c))).alias(f"s_{label}_{c}"))
    return aggs


def _arm_rows(roles: Roles) -> Column:
    rows = []
    for label in GROUPS:
        n = F.coalesce(F.col(f"n_{label}"), F.lit(0)).cast("bigint")
        fields = [F.lit(label).alias("group"), n.alias("n")]
        for c, name in zip(roles.binary, ("treatment_rate", "visit_rate", "conversion_rate")):
            fields.append(ratio(F.col(f"s_{label}_{c}"), n).alias(name))
        rows.append(F.struct(*fields))
    return F.inline(F.array(*rows))


def arm_summary(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Unit count and rates for all units, the treated and the control (always 3 rows)."""
    return units.agg(*_arm_aggs(roles)).select(_arm_rows(roles))


def per_test_arm_summary(units: DataFrame, tests: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """``arm_summary`` per test of the catalogue, including tests without units."""
    per = units.groupBy("test_id").agg(*_arm_aggs(roles))
    catalogue = tests.select("test_id").distinct()
    return catalogue.join(per, "test_id", "left").select("test_id", _arm_rows(roles))


def class_balance(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Count and percentage of each value of the secondary outcome, outcome and treatment."""
    cols = [roles.secondary_outcome, roles.outcome, roles.treatment]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        for v in (0, 1):
            aggs.append(F.count_if(F.col(c) == v).alias(f"{c}__{v}"))
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("value"),
                     F.col(f"{c}__{v}").alias("count"),
                     (F.lit(100.0) * ratio(F.col(f"{c}__{v}"), F.col("_n"))).alias("pct"))
            for c in cols for v in (0, 1)]
    return units.agg(*aggs).select(F.inline(F.array(*rows))).where(F.col("count") > 0)


def class_weights(units: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Negatives over positives for each outcome, both arms pooled: a positive row's weight."""
    outcomes = [roles.outcome, roles.secondary_outcome]
    aggs = []
    for c in outcomes:
        aggs += [F.count_if(F.col(c) == 0).alias(f"{c}__neg"), F.count_if(F.col(c) == 1).alias(f"{c}__pos")]
    rows = [F.struct(F.lit(c).alias("outcome"), F.col(f"{c}__neg").alias("negatives"),
                     F.col(f"{c}__pos").alias("positives"),
                     ratio(F.col(f"{c}__neg"), F.col(f"{c}__pos")).alias("weight"))
            for c in outcomes]
    return units.agg(*aggs).select(F.inline(F.array(*rows)))


def _ate_aggs(roles: Roles, outcome: str | None = None) -> list[Column]:
    t, y = F.col(roles.treatment), F.col(outcome or roles.outcome)
    return [F.count_if(t == 1).alias("n_treated"), F.count_if(t == 0).alias("n_control"),
            F.sum(F.when(t == 1, y)).alias("_y1"), F.sum(F.when(t == 0, y)).alias("_y0")]


def empirical_ate(units: DataFrame, roles: Roles = Roles(), outcome: str | None = None) -> DataFrame:
    """Mean outcome of treated minus mean outcome of control units, in one row."""
    a = units.agg(*_ate_aggs(roles, outcome))
    return a.select("n_treated", "n_control",
                    ratio(F.col("_y1"), F.col("n_treated")).alias("treated_rate"),
                    ratio(F.col("_y0"), F.col("n_control")).alias("control_rate"),
                    rate_diff(F.col("_y1"), F.col("n_treated"), F.col("_y0"), F.col("n_control")).alias("ate"))


def per_test_ate(units: DataFrame, tests: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Empirical effect per test beside its planned and observed treated share."""
    per = units.groupBy("test_id").agg(*_ate_aggs(roles))
    out = tests.select("test_id", "planned_treated_share").join(per, "test_id", "left")
    n1 = F.coalesce(F.col("n_treated"), F.lit(0)).cast("bigint")
    n0 = F.coalesce(F.col("n_control"), F.lit(0)).cast("bigint")
    return out.select("test_id", n1.alias("n_treated"), n0.alias("n_control"),
                      ratio(n1, n1 + n0).alias("observed_share"), "planned_treated_share",
                      rate_diff(F.col("_y1"), n1, F.col("_y0"), n0).alias("ate"))


def long_features(units: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per unit and feature: ``keep`` columns, ``feature`` and ``value``."""
    stacked = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"),
                                          F.col(f).cast("double").alias("value"))
                                 for f in features]))
    return units.select(*keep, stacked)


QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def covariate_balance(units: DataFrame, roles: Roles = Roles(), features: Sequence[str] | None = None,
                      accuracy: int = 10000, margin: float = 0.002) -> DataFrame:
    """Per feature and arm: n, mean, sample sd, min, exact quartiles and max.

    Quartiles interpolate linearly at 0-based position p * (n - 1). Exact without ranking
    every value: one aggregation pass gives the moments and, from a quantile sketch, a
    bracket of values around each quartile (probabilities p -/+ ``margin``, far wider
    than the sketch's error). One counting pass finds the values below each bracket; only
    rows inside brackets are counted per distinct value (ties collapse map-side) and
    accumulated in order. A bracket that misses its ranks widens to the whole group.
    Nulls are left out.
    """
    spark = units.sparkSession
    features = list(features or roles.features)
    probs = sorted({max(0.0, p - margin) for _, p in QUARTILES} | {min(1.0, p + margin) for _, p in QUARTILES})
    aggs = []
    for f in features:
        c = F.col(f)
        aggs += [F.count(c).alias(f"{f}__n"), F.avg(c).alias(f"{f}__mean"), F.stddev_samp(c).alias(f"{f}__sd"),
                 F.min(c).alias(f"{f}__min"), F.max(c).alias(f"{f}__max"),
                 F.percentile_approx(c, probs, accuracy).alias(f"{f}__q")]
    wide = units.where(F.col(roles.treatment).isNotNull()).groupBy(roles.treatment).agg(*aggs).collect()
    stats, brackets, places = [], [], {}
    for row in wide:
        arm = int(row[roles.treatment])
        for f in features:
            n = row[f"{f}__n"]
            stats.append((f, arm, n, row[f"{f}__mean"], row[f"{f}__sd"], row[f"{f}__min"], row[f"{f}__max"]))
            sketch = dict(zip(probs, row[f"{f}__q"] or []))
            for name, p in QUARTILES if n else ():
                pos = p * (n - 1)
                places[f, arm, name] = len(brackets), pos
                brackets.append(Bracket(f, float(sketch[max(0.0, p - margin)]), float(sketch[min(1.0, p + margin)]),
                                        math.floor(pos) + 1, math.ceil(pos) + 1, arm))
    found = values_at_ranks(units, brackets, roles.treatment)

    def quartile(f: str, arm: int, name: str) -> float | None:
        if (f, arm, name) not in places:
            return None
        number, pos = places[f, arm, name]
        low, high = (found[number, rank(pos) + 1][0] for rank in (math.floor, math.ceil))
        return low + (pos - math.floor(pos)) * (high - low)

    out = [(f, arm, n, mean, sd, low, *(quartile(f, arm, name) for name, _ in QUARTILES), high)
           for f, arm, n, mean, sd, low, high in stats]
    return spark.createDataFrame(out, "feature string, treatment int, n bigint, mean double, stddev double, "
                                      "min double, q1 double, median double, q3 double, max double")


def covariate_balance_approx(units: DataFrame, roles: Roles = Roles(),
                             features: Sequence[str] | None = None,
                             accuracy: int = 10000) -> DataFrame:
    """Per feature and arm: exact n, mean, min, max and approximate quartiles.

    One aggregation pass; ``percentile_approx`` keeps a mergeable sketch per group, whose
    rank error is at most n / accuracy.
    """
    features = list(features or roles.features)
    aggs = []
    for f in features:
        c = F.col(f)
        aggs += [F.count(c).alias(f"{f}__n"), F.avg(c).alias(f"{f}__mean"),
                 F.min(c).alias(f"{f}__min"), F.max(c).alias(f"{f}__max"),
                 F.percentile_approx(c, [p for _, p in QUARTILES], accuracy).alias(f"{f}__q")]
    wide = units.groupBy(roles.treatment).agg(*aggs)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"),
                     F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__min").alias("min"),
                     F.col(f"{f}__q")[0].alias("q1"), F.col(f"{f}__q")[1].alias("median"),
                     F.col(f"{f}__q")[2].alias("q3"), F.col(f"{f}__max").alias("max"))
            for f in features]
    return wide.select(F.col(roles.treatment).cast("int").alias("treatment"),
                       F.inline(F.array(*rows))).where(F.col("n") > 0) \
        .select("feature", "treatment", "n", "mean", "min", "q1", "median", "q3", "max")


def feature_density(units: DataFrame, roles: Roles = Roles(), n_bins: int = 50,
                    features: Sequence[str] | None = None) -> DataFrame:
    """Histogram of each feature per arm on shared equal-width bins, empty bins included.

    Bins split [min, max] of the feature over all units; x = max falls in the last bin
    and a constant feature puts every unit in bin 1. The counting pass aggregates
    map-side to at most features x arms x bins rows per task.
    """
    features = list(features or roles.features)
    rng = units.agg(*[F.min(f).alias(f"{f}__lo") for f in features],
                    *[F.max(f).alias(f"{f}__hi") for f in features])
    bounds = rng.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__lo").alias("fmin"),
                 F.col(f"{f}__hi").alias("fmax")) for f in features])))
    long = long_features(units, features, [roles.treatment]).withColumnRenamed(roles.treatment, "treatment")
    width = (F.col("fmax") - F.col("fmin")) / F.lit(float(n_bins))
    binned = long.join(F.broadcast(bounds), "feature").withColumn(
        "bin", F.when(F.col("fmax") == F.col("fmin"), F.lit(1)).otherwise(
            F.least(F.lit(n_bins), (F.floor((F.col("value") - F.col("fmin")) / width) + 1).cast("int"))))
    counts = binned.where(F.col("value").isNotNull()).groupBy("feature", "treatment", "bin").agg(
        F.count(F.lit(1)).alias("n"))
    arm_sizes = units.groupBy(F.col(roles.treatment).alias("treatment")).agg(F.count(F.lit(1)).alias("arm_n"))
    grid = (bounds.select("feature", "fmin", "fmax")
            .withColumn("treatment", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(n_bins)))))
    w = (F.col("fmax") - F.col("fmin")) / F.lit(float(n_bins))
    out = (grid.join(counts, ["feature", "treatment", "bin"], "left")
           .join(arm_sizes, "treatment", "left"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select("feature", F.col("treatment").cast("int"), F.col("bin").cast("int"),
                      (F.col("fmin") + (F.col("bin") - 1) * w).alias("lo"),
                      F.when(F.col("bin") == n_bins, F.col("fmax"))
                      .otherwise(F.col("fmin") + F.col("bin") * w).alias("hi"),
                      n.alias("n"), ratio(n, F.col("arm_n")).alias("share"))


def feature_correlation(units: DataFrame, roles: Roles = Roles(), threshold: float = 0.5,
                        features: Sequence[str] | None = None) -> DataFrame:
    """Pearson r of every feature pair; null for a constant feature.

    Two passes over the rows with every feature present: the means (a handful of numbers
    collected), then plain sums of centered products for all pairs. Centering first keeps
    the sums numerically stable, and simple sums aggregate far faster than one
    co-moment aggregate per pair.
    """
    features = list(features or roles.features)
    complete = units.where(F.expr(" AND ".join(f"`{f}` IS NOT NULL" for f in features)) if features else "true")
    means = complete.agg(*[F.avg(f).alias(f) for f in features],
                         *[(F.min(f) < F.max(f)).alias(f"{f}__varies") for f in features]).first()
    centered = {f: F.col(f) - F.lit(means[f] if means[f] is not None else 0.0) for f in features}
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    sums = complete.agg(*[F.sum(centered[f] * centered[f]).alias(f"{f}__ss") for f in features],
                        *[F.sum(centered[a] * centered[b]).alias(f"{a}__{b}__sp") for a, b in pairs])
    rows = []
    for a, b in pairs:
        den = F.sqrt(F.col(f"{a}__ss") * F.col(f"{b}__ss"))
        r = F.when((den > 0) & F.lit(bool(means[f"{a}__varies"] and means[f"{b}__varies"])), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"{a}__{b}__sp") / den)))
        rows.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), r.alias("r")))
    out = sums.select(F.inline(F.array(*rows)))
    return out.withColumn("strong", F.abs(F.col("r")) >= F.lit(threshold))


def bucket_boundaries(units: DataFrame, features: Sequence[str], q: int = 4, id_col: str = "unit_id") -> dict[str, list[tuple[float, int]]]:
    """Per feature, the (value, id) where each bucket 2..q begins.

    With ranks r by (value, id) and bucket = max(1, ceil(q (r - 1) / (n - 1))), bucket b
    begins at rank floor((b - 1) (n - 1) / q) + 2. The boundary rows are found by exact
    selection (see :mod:`upshot.operators.selection`), so no row-level shuffle is needed.
    """

    def starts(n: int) -> list[tuple[int, float]]:
        if n < 2:
            return []
        return [((b - 1) * (n - 1) // q + 2, (b - 1) / q) for b in range(2, q + 1)]

    return rows_at_ranks(units, features, starts, id_col)


def quantile_buckets(units: DataFrame, roles: Roles = Roles(), q: int = 4,
                     features: Sequence[str] | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Equal-frequency bucket of every unit for every feature, ties split by unit id.

    With 1-based rank r of n rows by (value, id): bucket = max(1, ceil(q (r - 1) / (n - 1))).
    Only the q - 1 boundary rows per feature are located exactly; every unit's bucket is
    then a comparison with them, so the unit-feature rows never shuffle.
    """
    features = list(features or roles.features)
    starts = bucket_boundaries(units, features, q, roles.id_col)
    unit, bucket = F.col(roles.id_col), F.lit(1)
    for b in range(q - 1):
        value, first = (by_position([starts[f][b][part] if b < len(starts[f]) else None for f in features], "_f") for part in (0, 1))
        bucket += F.when((F.col("_v") > value) | ((F.col("_v") == value) & (unit >= first)), 1).otherwise(0)
    long = feature_values(units, features, [roles.id_col, *keep])
    return long.select(roles.id_col, by_position(features, "_f").alias("feature"), bucket.alias("bucket"), *keep)


def quartile_uplift(units: DataFrame, roles: Roles = Roles(), q: int = 4,
                    features: Sequence[str] | None = None) -> DataFrame:
    """Treated minus control mean outcome per outcome, feature and feature quartile."""
    outcomes = [roles.outcome, roles.secondary_outcome]
    b = quantile_buckets(units, roles, q, features, keep=[roles.treatment, *outcomes])
    t = F.col(roles.treatment)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(t == 1).alias("n_treated"),
            F.count_if(t == 0).alias("_n0")]
    for y in outcomes:
        aggs += [F.sum(F.when(t == 1, F.col(y))).alias(f"{y}__1"), F.sum(F.when(t == 0, F.col(y))).alias(f"{y}__0")]
    cells = b.groupBy("feature", F.col("bucket").alias("quartile")).agg(*aggs)
    rows = [F.struct(F.lit(y).alias("outcome"),
                     rate_diff(F.col(f"{y}__1"), F.col("n_treated"), F.col(f"{y}__0"), F.col("_n0")).alias("uplift"))
            for y in outcomes]
    return cells.select("feature", "quartile", "n", "n_treated", F.inline(F.array(*rows))) \
        .select("outcome", "feature", F.col("quartile").cast("int"), "n", "n_treated", "uplift")



def probability_histogram(scored: DataFrame, p_col: str = "p", arm_col: str = "treatment",
                          n_bins: int = 50) -> DataFrame:
    """Counts of a probability in equal bins of [0, 1] per arm, with each arm's range.

    Bin b covers [(b - 1) / B, b / B); p = 1 falls in bin B. Empty bins are included.
    """
    p = F.col(p_col)
    binned = scored.select(F.col(arm_col).cast("int").alias("treatment"), p.alias("_p"),
                           F.least(F.lit(n_bins), (F.floor(p * n_bins) + 1).cast("int")).alias("bin"))
    counts = binned.groupBy("treatment", "bin").agg(F.count(F.lit(1)).alias("n"))
    arms = binned.groupBy("treatment").agg(F.count(F.lit(1)).alias("_arm"), F.min("_p").alias("min_p"),
                                           F.max("_p").alias("max_p"))
    grid = scored.sparkSession.range(1).select(
        F.explode(F.array(F.lit(0), F.lit(1))).alias("treatment")).withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(n_bins))))
    out = grid.join(counts, ["treatment", "bin"], "left").join(arms, "treatment", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select("treatment", F.col("bin").cast("int"), n.alias("n"), ratio(n, F.col("_arm")).alias("share"),
                      "min_p", "max_p")


def balance_smd(units: DataFrame, roles: Roles = Roles(), threshold: float = 0.1,
                features: Sequence[str] | None = None) -> DataFrame:
    """Standardized mean difference of each feature between arms, within each test.

    smd = (mean treated - mean control) / sqrt((var treated + var control) / 2), null when
    an arm has fewer than two units or both variances are 0; ``imbalanced`` flags
    |smd| > threshold. One aggregation pass grouped by test and arm.
    """
    features = list(features or roles.features)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__m"), F.var_samp(f).alias(f"{f}__v")]
    per = units.groupBy("test_id", F.col(roles.treatment).alias("_arm")).agg(*aggs)
    t1 = per.where(F.col("_arm") == 1).select("test_id", *[F.col(c).alias(f"t_{c}") for c in per.columns[2:]])
    t0 = per.where(F.col("_arm") == 0).select("test_id", *[F.col(c).alias(f"c_{c}") for c in per.columns[2:]])
    j = t1.join(t0, "test_id", "full")
    rows = []
    for f in features:
        pooled = F.sqrt((F.col(f"t_{f}__v") + F.col(f"c_{f}__v")) / F.lit(2.0))
        smd = F.when(pooled > 0, (F.col(f"t_{f}__m") - F.col(f"c_{f}__m")) / pooled)
        rows.append(F.struct(F.lit(f).alias("feature"), F.col(f"t_{f}__m").alias("mean_treated"),
                             F.col(f"c_{f}__m").alias("mean_control"), smd.alias("smd")))
    out = j.select("test_id", F.coalesce(F.col("t__n"), F.lit(0)).cast("bigint").alias("n_treated"),
                   F.coalesce(F.col("c__n"), F.lit(0)).cast("bigint").alias("n_control"), F.inline(F.array(*rows)))
    return out.withColumn("imbalanced", F.abs(F.col("smd")) > F.lit(threshold))


def late_arrivals(trials: DataFrame, tests: DataFrame, late_days: float = 3.0) -> DataFrame:
    """Per test: stored records, those landing more than ``late_days`` after exposure, and delays.

    Reads the stored records as delivered (copies and re-sends included): a delivery
    monitor, not an experiment statistic.
    """
    delay = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("exposed_at"))) / F.lit(86_400_000_000.0)
    per = trials.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(delay > late_days).alias("n_late"),
        F.max(delay).alias("max_delay_days"), F.avg(delay).alias("mean_delay_days"))
    out = tests.select("test_id").join(per, "test_id", "left")
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint")
    late = F.coalesce(F.col("n_late"), F.lit(0)).cast("bigint")
    return out.select("test_id", n.alias("n_records"), late.alias("n_late"), ratio(late, n).alias("late_share"),
                      "mean_delay_days", "max_delay_days")


def test_significance(units: DataFrame, tests: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Per test and outcome: the effect with its standard error and 95% interval.

    ``share_z`` measures how far the treated share lies from the planned one, in standard
    errors. One aggregation by test; empty arms leave the effect null.
    """
    treated = F.col(roles.treatment) == 1
    outcomes = {"visit": roles.outcome, "conversion": roles.secondary_outcome}
    means = [F.avg(F.when(arm, F.col(c))).alias(f"{name}_{i}") for name, c in outcomes.items() for i, arm in ((1, treated), (0, ~treated))]
    arms = units.groupBy("test_id").agg(F.count_if(treated).alias("n1"), F.count_if(~treated).alias("n0"), *means)
    rows = F.inline(F.array(*[F.struct(F.lit(name).alias("outcome"), F.col(f"{name}_1").alias("p1"), F.col(f"{name}_0").alias("p0")) for name in outcomes]))
    n1, n0 = (F.coalesce(F.col(x), F.lit(0)).cast("bigint") for x in ("n1", "n0"))
    both = tests.select("test_id", "planned_treated_share").join(arms, "test_id", "left").withColumns({"n1": n1, "n0": n0})
    out = both.select("test_id", "n1", "n0", "planned_treated_share", rows)
    p1, p0, p, n = F.col("p1"), F.col("p0"), F.col("planned_treated_share"), F.col("n1") + F.col("n0")
    error = F.sqrt(F.try_divide(p1 * (1 - p1), F.col("n1")) + F.try_divide(p0 * (1 - p0), F.col("n0")))
    out = out.withColumns({"ate": p1 - p0, "std_error": error})
    low, high = (F.col("ate") + sign * 1.96 * F.col("std_error") for sign in (-1, 1))
    share = F.when((n > 0) & (p > 0) & (p < 1), (F.col("n1") / n - p) / F.sqrt(p * (1 - p) / n))
    return out.select("test_id", "outcome", F.col("n1").alias("n_treated"), F.col("n0").alias("n_control"), "ate", "std_error",
                      low.alias("ci_low"), high.alias("ci_high"), ((low > 0) | (high < 0)).alias("significant"), share.alias("share_z"))
