"""How results, features and scores move over time: replayed effects, drift, rescoring.

Each report follows one experiment through its deliveries: what was known of its effect week
by week, whether late units resemble early ones, and how far rescoring reorders the units.
All of them reduce the records to changes or to counts per distinct value before anything is
ordered, so a hot test costs map-side work, not one large task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upshot.functions.expressions import invalid_reason, ratio, rate_diff
from upshot.operators.diagnostics import long_features
from upshot.operators.ranking import join_small, mean_ranks, running_totals
from upshot.session import materialize
from upshot.sources.schemas import Roles

WEEK = 7 * 24 * 3600 * 1_000_000
#: Microseconds from the epoch, a Thursday, to the first Monday after it.
FIRST_MONDAY = 4 * 24 * 3600 * 1_000_000

COUNTS = ("n_treated", "n_control", "y_treated", "y_control")


def _monday_after(c: str) -> Column:
    """The first Monday, 00:00 UTC, later than a timestamp, as microseconds; in any session time zone."""
    return F.unix_micros(c) - F.pmod(F.unix_micros(c) - FIRST_MONDAY, F.lit(WEEK)) + WEEK


def results_as_known(trials: DataFrame, roles: Roles = Roles(), version_col: str = "loaded_at") -> DataFrame:
    """Each test's effect at every Monday (UTC), from the records loaded before it.

    A record counts from the Monday after it was loaded until the Monday after its successor
    was, so the table is not cleaned once for every week: each version of a unit adds its
    counts at its first Monday and takes them back at its successor's. Summed by test and week,
    these changes run up to the state of every week. Invalid records add nothing, but end the
    version before them.
    """
    t, y = F.col(roles.treatment), F.col(roles.outcome)
    valid = invalid_reason(roles).isNull()
    # One number holds what the record says: 2 * treatment + outcome, or -1 if it is invalid.
    state = F.when(valid, 2 * t + y).otherwise(F.lit(-1))
    records = trials.select(F.col(roles.id_col).alias("_id"), "test_id", _monday_after(version_col).alias("_week"),
                            F.col(version_col).alias("_version"), state.alias("_state"))
    latest = records.groupBy("_id", "_week").agg(F.max_by("test_id", "_version").alias("test_id"), F.max_by("_state", "_version").alias("_state"))
    successor = F.lead("_week").over(Window.partitionBy("_id").orderBy("_week"))
    versions = latest.withColumn("_until", successor).where("_state >= 0")
    holds = {"n_treated": F.col("_state") >= 2, "n_control": F.col("_state") < 2, "y_treated": F.col("_state") == 3, "y_control": F.col("_state") == 1}
    changes = versions.select("test_id", *[c.cast("int").alias(name) for name, c in holds.items()], F.inline(F.array(
        F.struct(F.col("_week").alias("_week"), F.lit(1).alias("_sign")),
        F.struct(F.col("_until").alias("_week"), F.lit(-1).alias("_sign"))))).where("_week is not null")
    weekly = changes.groupBy("test_id", "_week").agg(*[F.sum(F.col(c) * F.col("_sign")).alias(c) for c in COUNTS])
    span = records.groupBy("test_id").agg(F.min("_week").alias("_first"), F.max("_week").alias("_last"))
    grid = span.select("test_id", F.explode(F.sequence("_first", "_last", F.lit(WEEK).cast("bigint"))).alias("_week"))
    so_far = Window.partitionBy("test_id").orderBy("_week").rowsBetween(Window.unboundedPreceding, 0)
    known = grid.join(weekly, ["test_id", "_week"], "left").select(
        "test_id", F.timestamp_micros("_week").alias("as_of"), *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in COUNTS])
    effect = rate_diff(F.col("y_treated"), F.col("n_treated"), F.col("y_control"), F.col("n_control"))
    return known.select("test_id", "as_of", "n_treated", "n_control", effect.alias("ate"))


def distribution_gap(values: DataFrame, group_cols: Sequence[str], value_col: str, late_col: str) -> DataFrame:
    """Largest gap between the distributions of early and late values, per group.

    Counts both sides of every distinct value, then runs them up in the order of the values:
    ties collapse before the shuffle and a group may span any number of tasks. Returns the
    group, ``n_early``, ``n_late`` and ``shift``, which is null if either side is empty.
    """
    g, late = list(group_cols), F.col(late_col)
    counts = materialize(values.groupBy(*g, F.col(value_col).alias("_v")).agg(F.count_if(~late).alias("_early"), F.count_if(late).alias("_late")))
    sizes = counts.groupBy(*g).agg(F.sum("_early").alias("n_early"), F.sum("_late").alias("n_late"))
    reached = join_small(running_totals(counts, [F.col("_v").asc()], ["_early", "_late"], g), materialize(sizes), g)
    gap = F.abs(ratio(F.col("_early_cum"), F.col("n_early")) - ratio(F.col("_late_cum"), F.col("n_late")))
    return reached.groupBy(*g).agg(F.first("n_early").alias("n_early"), F.first("n_late").alias("n_late"), F.max(gap).alias("shift"))


def feature_drift(units: DataFrame, roles: Roles = Roles(), time_col: str = "exposed_at") -> DataFrame:
    """Per test and feature: how far the feature's distribution moved between early and late units.

    A unit's week counts from the first exposure of its test; the later half of the weeks is
    late. ``shift`` is the two-sample Kolmogorov-Smirnov statistic.
    """
    time = F.unix_micros(time_col)
    spans = units.groupBy("test_id").agg(F.min(time).alias("_first"), F.max(time).alias("_last"))

    def week(moment: Column) -> Column:
        return F.floor((moment - F.col("_first")) / WEEK)

    dated = join_small(units.select("test_id", time.alias("_time"), *roles.features), materialize(spans), ["test_id"])
    halves = dated.withColumn("_is_late", 2 * week(F.col("_time")) > week(F.col("_last")))
    long = long_features(halves, roles.features, ["test_id", "_is_late"])
    return distribution_gap(long, ["test_id", "feature"], "value", "_is_late").select("test_id", "feature", "n_early", "n_late", "shift")


def rescore_stability(unit_scores: DataFrame) -> DataFrame:
    """Per model: rank correlation between the superseded and the current score of its units.

    Only a unit's two latest scores count; the correlation leaves out pairs with a null or NaN.
    Equal scores share the mean of their ranks. Pairs are counted per distinct pair of scores,
    so frequent scores shrink before they meet their ranks.
    """
    place = F.dense_rank().over(Window.partitionBy("unit_id", "model").orderBy(F.col("scored_at").desc()))
    two = unit_scores.select("unit_id", "model", "score", place.alias("_place")).where("_place <= 2")
    pairs = two.groupBy("unit_id", "model").agg(
        F.max(F.when(F.col("_place") == 1, F.col("score"))).alias("_new"),
        F.max(F.when(F.col("_place") == 2, F.col("score"))).alias("_old"), (F.max("_place") == 2).alias("_rescored"))
    usable = F.col("_rescored") & F.col("_new").isNotNull() & ~F.isnan("_new") & F.col("_old").isNotNull() & ~F.isnan("_old")
    counted = materialize(pairs.select("model", "_rescored", usable.alias("_usable"), *[F.when(usable, F.col(c)).alias(c) for c in ("_old", "_new")])
                          .groupBy("model", "_rescored", "_usable", "_old", "_new").agg(F.count(F.lit(1)).alias("_n")))
    compared = counted.where("_usable").select("model", "_old", "_new", "_n")
    sides = compared.select("model", "_n", F.inline(F.array(*[F.struct(F.lit(s).alias("_side"), F.col(s).alias("_score")) for s in ("_old", "_new")])))
    ranks = materialize(mean_ranks(sides, "_score", ["model", "_side"], "_n"))
    for side in ("_old", "_new"):
        own = ranks.where(F.col("_side") == side).select("model", F.col("_score").alias(side), F.col("_rank").alias(f"{side}_rank"))
        compared = compared.join(own, ["model", side])
    sizes = counted.groupBy("model").agg(
        F.sum(F.when(F.col("_rescored"), F.col("_n")).otherwise(0)).alias("n_rescored"), F.sum(F.when(F.col("_usable"), F.col("_n")).otherwise(0)).alias("n_compared"))
    # Ranks minus their mean, doubled: whole numbers, so equal orders give exactly 1.
    centred = {s: 2 * F.col(f"{s}_rank") - F.col("n_compared") - 1 for s in ("_old", "_new")}
    products = compared.join(F.broadcast(sizes), "model").groupBy("model").agg(
        F.sum(F.col("_n") * centred["_old"] * centred["_new"]).alias("_both"),
        *[F.sum(F.col("_n") * c * c).alias(f"_sq{s}") for s, c in centred.items()])
    correlation = F.try_divide(F.col("_both"), F.sqrt(F.col("_sq_old") * F.col("_sq_new")))
    bounded = F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
    return sizes.join(products, "model", "left").select("model", "n_rescored", "n_compared", bounded.alias("rank_correlation"))
