"""Smooth density outlines of features per arm, from counts instead of all values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upshot.operators.diagnostics import long_features
from upshot.operators.ranking import join_small
from upshot.session import materialize
from upshot.sources.schemas import Roles

#: Cells per bandwidth. Each keeps the mean of its values, so shared values are exact and the
#: error of the others stays below 0.3% of the highest density.
CELLS = 8
#: Bandwidths over which a cell spreads; the rest of the normal density is below 1e-7.
REACH = 6


def density_outlines(values: DataFrame, arm_col: str = "treatment") -> DataFrame:
    """Normal kernel density of each ``variable`` and arm at points half a bandwidth apart.

    ``values`` has the columns ``variable``, ``value`` and the arm; nulls are left out. With n
    values and sample deviation s the bandwidth is h = s * n ** -0.2, and points run from 3 h below
    the smallest value to 3 h above the largest. Values are counted in narrow cells map-side, and
    only the cells are smoothed. An arm without two different values has no rows.
    """
    own = ["variable", arm_col]
    known = values.where("value is not null")
    sizes = known.groupBy(*own).agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("_low"), F.max("value").alias("_high"), F.stddev_samp("value").alias("_sd"))
    sizes = materialize(sizes.where("_low < _high").withColumn("_h", F.col("_sd") * F.pow("_n", F.lit(-0.2))))
    h, start = F.col("_h"), F.col("_low") - 3 * F.col("_h")
    placed = join_small(known, sizes, own)
    cells = placed.groupBy(*own, F.floor((F.col("value") - F.col("_low")) / h * CELLS).alias("_cell")).agg(F.count(F.lit(1)).alias("_c"), F.avg("value").alias("_mean"))
    cells = join_small(cells, sizes, own)
    centre = (F.col("_mean") - start) / h * 2
    near = cells.withColumn("point", F.explode(F.sequence(F.ceil(centre - 2 * REACH), F.floor(centre + 2 * REACH))))
    away = (F.col("point") - centre) / 2
    smoothed = near.groupBy(*own, "point").agg((F.sum(F.col("_c") * F.exp(-away * away / 2))).alias("_sum"))
    last = F.ceil((F.col("_high") - F.col("_low")) / h * 2 + 12)
    last = F.when(start + (last - 1) * h / 2 >= F.col("_high") + 3 * h, last - 1).otherwise(last)
    grid = sizes.withColumn("point", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    density = F.coalesce("_sum", F.lit(0.0)) / (F.col("_n") * h * math.sqrt(2 * math.pi))
    return grid.join(smoothed, [*own, "point"], "left").select(
        "variable", F.col(arm_col).cast("int").alias("treatment"), F.col("point").cast("int"), (start + F.col("point") * h / 2).alias("x"), density.alias("density"))


def usable_propensities(propensities: DataFrame) -> DataFrame:
    """Each unit's latest estimated treatment probability ``e``, if strictly between 0 and 1."""
    latest = propensities.groupBy("unit_id").agg(F.max_by("propensity", "estimated_at").alias("e"))
    return latest.where("e > 0 and e < 1")


def arm_outlines(units: DataFrame, propensities: DataFrame, roles: Roles = Roles(), features: Sequence[str] | None = None) -> DataFrame:
    """Density outlines of the features and of the treatment probability ('propensity') per arm."""
    plain = long_features(units, list(features or roles.features), [roles.treatment]).withColumnRenamed("feature", "variable")
    chances = units.join(usable_propensities(propensities).withColumnRenamed("unit_id", roles.id_col), roles.id_col)
    return density_outlines(plain.unionByName(chances.select(roles.treatment, F.lit("propensity").alias("variable"), F.col("e").alias("value"))), roles.treatment)
