"""The exploration job: the diagnostics of an experiment, each written as a result table.

Class balance, arm summaries, covariate balance (exact and per test of randomization),
feature density, correlations, quartile uplift, the positivity check and the overlap of
the predicted treatment probability. Returns one row per written table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from upshot.learners.base import parallel
from upshot.operators import diagnostics
from upshot.plans.store import mark_done
from upshot.sources.schemas import Roles


def explore_experiment(spark: SparkSession, units: DataFrame, out: str, roles: Roles = Roles(),
                       positivity: Callable[[], tuple[DataFrame, DataFrame]] | None = None) -> DataFrame:
    """Write each diagnostic table of ``units`` under ``out``; one row per table written.

    Training the model behind ``positivity`` is many short jobs, which leave cores idle; the
    other tables are written meanwhile, one after the other.
    """
    units = units.select(roles.id_col, "test_id", *roles.features, *roles.binary)
    tables: dict[str, Callable[[], DataFrame]] = {
        "class_balance": lambda: diagnostics.class_balance(units, roles),
        "arm_summary": lambda: diagnostics.arm_summary(units, roles),
        "covariate_balance": lambda: diagnostics.covariate_balance(units, roles),
        "feature_density": lambda: diagnostics.feature_density(units, roles),
        "feature_correlation": lambda: diagnostics.feature_correlation(units, roles),
        "quartile_uplift": lambda: diagnostics.quartile_uplift(units, roles),
    }

    def write(name: str, table: DataFrame) -> tuple[str, int, str]:
        path = f"{out}/{name}"
        table.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    groups = {"units": lambda: [write(name, build()) for name, build in tables.items()]}
    if positivity is not None:
        groups["model"] = lambda: [write(*named) for named in zip(("positivity_check", "propensity_overlap"), positivity())]
    written = parallel(groups)
    rows = [row for group in groups for row in written[group]]
    mark_done(spark, out)
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, path string")


__all__ = ["explore_experiment"]
