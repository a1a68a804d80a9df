"""The targeting job: from raw records and outside scores to each strategy's target list.

Reports on the raw records and scores, takes the clean units joined with their latest scores,
ranks the population for the random, response and effect strategies, writes each
strategy's selected units (partitioned by strategy) and values them under the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upshot.operators import cleaning, policy, scores
from upshot.plans.store import mark_done
from upshot.sources.schemas import Roles


def target_under_budget(spark: SparkSession, trials: DataFrame, unit_scores: DataFrame, units: DataFrame,
                        aligned: DataFrame, out: str,
                        roles: Roles = Roles(), effect_model: str = "xlearner_v2",
                        response_model: str = "resp_gbt_v3", budget: float = 10_000.0,
                        cost_per_unit: float = 0.18, value_per_outcome: float = 1.0) -> DataFrame:
    """Write validation, score quality, target lists and the comparison; return the comparison."""
    cleaning.validate_experiment(trials, roles).write.mode("overwrite").parquet(f"{out}/validation")
    scores.score_quality_report(units, unit_scores, roles).write.mode("overwrite").parquet(f"{out}/score_quality")
    pop = aligned.where(F.col("model") == effect_model).select("unit_id", F.col("score").alias("tau"))
    resp = aligned.where(F.col("model") == response_model).select("unit_id", F.col("score").alias("p_response"))
    selections = policy.strategy_selections(pop, resp, budget, cost_per_unit)
    selections.write.mode("overwrite").partitionBy("strategy").parquet(f"{out}/targets")
    written = spark.read.parquet(f"{out}/targets")
    result = policy.value_strategies(written, budget, cost_per_unit, value_per_outcome)
    result.write.mode("overwrite").parquet(f"{out}/comparison")
    mark_done(spark, out)
    return spark.read.parquet(f"{out}/comparison").select(
        "rank", "strategy", "n_targeted", "total_value", "total_cost", "roi")


def spend_shared_budget(spark: SparkSession, population: DataFrame, tests: DataFrame, out: str, budget: float = 1_000.0) -> DataFrame:
    """Write the units that one budget for all tests selects, and what each test gets of it; return the units.

    ``out/per_test`` holds, per test with selected units: their number, cost and expected value.
    """
    policy.allocate_shared_budget(population, tests, budget).write.mode("overwrite").parquet(f"{out}/targets")
    targets = spark.read.parquet(f"{out}/targets")
    cost = F.col("n_units") * F.col("cost_per_unit")
    shares = targets.groupBy("test_id").agg(F.count(F.lit(1)).alias("n_units"), F.sum("value_per_cost").alias("_worth")) \
        .join(tests.select("test_id", "cost_per_unit"), "test_id").select(
            "test_id", "n_units", cost.alias("cost"), (F.col("_worth") * F.col("cost_per_unit")).alias("expected_value"))
    shares.write.mode("overwrite").parquet(f"{out}/per_test")
    mark_done(spark, out)
    return targets
