"""Outside model scores: resolving rescored rows and aligning scores to clean units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upshot.functions.expressions import rate_diff
from upshot.sources.schemas import Roles


def current_scores(unit_scores: DataFrame) -> DataFrame:
    """The latest score row of each (unit, model), with the number of rows it replaced.

    ``max_by`` over fixed-width columns runs as a hash aggregate with map-side partial
    aggregation, so even a (unit, model) rescored into a large share of the rows is
    merged before the shuffle; the later join moves only deduplicated rows.
    """
    return unit_scores.groupBy("unit_id", "model").agg(
        F.max_by("score", "scored_at").alias("score"),
        F.max("scored_at").alias("scored_at"),
        F.count(F.lit(1)).alias("n_rows"))


def _usable(score_col: str = "score"):
    c = F.col(score_col)
    return c.isNotNull() & ~F.isnan(c)


def align_units(units: DataFrame, unit_scores: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """One row per clean unit and model with a valid current score.

    Null or NaN current scores leave the unit unscored for that model; scores of units
    outside ``units`` are dropped. Both sides are large, so this is a shuffle join on the
    unit id.
    """
    cur = current_scores(unit_scores).where(_usable()).select("unit_id", "model", "score")
    facts = units.select(F.col(roles.id_col).alias("unit_id"), "test_id",
                         F.col(roles.treatment).alias("treatment"),
                         F.col(roles.outcome).alias("visit"),
                         F.col(roles.secondary_outcome).alias("conversion"))
    return cur.join(facts, "unit_id").select(
        "unit_id", "model", "score", "test_id", "treatment", "visit", "conversion")


def score_quality_report(units: DataFrame, unit_scores: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Per model, counts of score rows that cannot be used as they are."""
    cur = current_scores(unit_scores)
    known = units.select(F.col(roles.id_col).alias("unit_id"), F.lit(True).alias("_known"))
    j = cur.join(known, "unit_id", "left")
    s = F.col("score")
    return j.groupBy("model").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum(F.col("n_rows") - 1).cast("bigint").alias("n_superseded"),
        F.count_if(s.isNull()).alias("n_null"),
        F.count_if(s.isNotNull() & F.isnan(s)).alias("n_nan"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown"),
        F.count_if(_usable() & F.col("_known").isNotNull()).alias("n_usable"))


def uplift_calibration(aligned: DataFrame) -> DataFrame:
    """Per model: scored units, mean score and the empirical effect on those units."""
    t, y = F.col("treatment"), F.col("visit")
    a = aligned.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.count_if(t == 1).alias("_n1"), F.count_if(t == 0).alias("_n0"),
        F.sum(F.when(t == 1, y)).alias("_y1"), F.sum(F.when(t == 0, y)).alias("_y0"))
    return a.select("model", "n", "mean_score",
                    rate_diff(F.col("_y1"), F.col("_n1"), F.col("_y0"), F.col("_n0")).alias("empirical_ate"))
