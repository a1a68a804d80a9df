"""From raw exposure records to one current, valid record per unit.

A unit may be delivered twice (identical copies) and re-sent later with corrections; the
record with the latest ``loaded_at`` is the unit's current record. A unit whose current
record fails validation is quarantined, even if an earlier record was valid.

One hash shuffle on the unit id does the work. The window keeps only the first row per
unit, and Spark applies that limit before the shuffle as well, so copies and superseded
records are dropped map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from upshot.functions.expressions import invalid_reason, is_binary, is_finite_value
from upshot.sources.schemas import Roles

#: Own columns carry a prefix, so that input columns of any other name pass through.
REASON, STATUS, ROW = "upshot_reason", "upshot_status", "upshot_row"
QUARANTINE_COLUMNS = ["unit_id", "test_id", "loaded_at", "source_file"]


def current_records(trials: DataFrame, roles: Roles = Roles(),
                    version_col: str = "loaded_at") -> DataFrame:
    """The latest record of every unit, with ``upshot_reason`` naming its first invalid column.

    Rows equal in (unit id, loaded_at) are copies, so any one of them represents the unit.
    """
    w = Window.partitionBy(roles.id_col).orderBy(F.col(version_col).desc())
    latest = (trials.withColumn(ROW, F.row_number().over(w))
              .where(F.col(ROW) == 1).drop(ROW))
    return latest.withColumn(REASON, invalid_reason(roles))


def clean_trials(trials: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """One row per unit whose current record is valid, values unchanged."""
    return current_records(trials, roles).where(F.col(REASON).isNull()).drop(REASON)


def quarantined_trials(trials: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """One row per unit whose current record is invalid, with the first failing column."""
    cur = current_records(trials, roles).where(F.col(REASON).isNotNull())
    return cur.select(*QUARANTINE_COLUMNS, F.col(REASON).alias("reason"))


def validate_experiment(trials: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Per role column, how many stored rows are null or outside the allowed values.

    One aggregation pass over the stored rows (copies included): binary columns must be
    0 or 1, features must not be NaN.
    """
    role_of = {roles.treatment: "treatment", roles.outcome: "outcome",
               roles.secondary_outcome: "secondary_outcome"}
    cols = list(roles.binary) + list(roles.features)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        bad = (~is_binary(c)) if c in role_of else (~is_finite_value(c))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & bad).alias(f"{c}__bad"))
    wide = trials.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.lit(role_of.get(c, "feature")).alias("role"),
                     F.col("_n").alias("n_rows"),
                     F.col(f"{c}__null").alias("n_null"),
                     F.col(f"{c}__bad").alias("n_invalid")) for c in cols]
    out = wide.select(F.inline(F.array(*rows)))
    return out.withColumn("ok", (F.col("n_null") == 0) & (F.col("n_invalid") == 0))
