"""Edge cases that jobs must handle: odd names, constants, single scenarios, new files."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_to_pandas
from upshot import queries
from upshot.operators import diagnostics
from upshot.operators.ranking import running_totals, top_candidates


def test_constant_features_have_no_correlation(spark):
    units = spark.range(1000).select(F.lit(0.1).alias("a"), F.lit(0.7).alias("b"), F.col("id").cast("double").alias("c"))
    rows = diagnostics.feature_correlation(units, features=["a", "b", "c"]).collect()
    assert [row.r for row in rows] == [None] * 3


def test_readout_matches_plain_arithmetic(spark):
    rows = [(1, 1, int(i < 6), 0) for i in range(10)] + [(1, 0, int(i < 1), 0) for i in range(10)] + [(2, 1, 1, 1)]
    units = spark.createDataFrame(rows, "test_id long, treatment int, visit int, conversion int")
    tests = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.5)], "test_id long, planned_treated_share double")
    found = {(r.test_id, r.outcome): r for r in diagnostics.test_significance(units, tests).collect()}
    first, error = found[1, "visit"], (0.6 * 0.4 / 10 + 0.1 * 0.9 / 10) ** 0.5
    assert len(found) == 6 and (first.ate, first.std_error, first.ci_low) == pytest.approx((0.5, error, 0.5 - 1.96 * error))
    assert first.significant and first.share_z == 0 and not found[1, "conversion"].significant
    assert found[2, "visit"].ate is None and found[2, "visit"].share_z == pytest.approx(1) and found[3, "visit"].n_treated == 0


def test_candidates_keep_the_top_of_every_group(spark):
    rows = spark.range(20000).select("id", (F.col("id") % 700).alias("g"), (F.xxhash64("id") % 50).cast("double").alias("s"))
    for groups in ([], ["g"]):
        kept = top_candidates(rows, "s", 5, groups)
        top = lambda df: sorted(df.groupBy(*groups).agg(F.slice(F.sort_array(F.collect_list("s"), False), 1, 5)).collect())
        assert top(kept) == top(rows) and kept.columns == rows.columns
    assert top_candidates(rows, "s", 5).count() < 5000


def test_running_totals_with_many_groups_and_batches(spark):
    rows = spark.range(30000).select("id", (F.col("id") % 3).alias("g"), F.lit(1).alias("one"))
    out = running_totals(rows, [F.col("id").asc()], ["one"], ["g"])
    assert out.where(F.col("one_cum") != F.floor(F.col("id") / 3) + 1).isEmpty() and out.count() == 30000


def test_own_names_in_the_input_pass_through_and_streams_read_new_files(spark, small_dir, scratch):
    trials = spark.read.parquet(f"{small_dir}/trials.parquet")
    parts = trials.withColumn("reason", F.lit("why")).withColumn("status", F.lit("s")).randomSplit([0.7, 0.3], 1)
    for name in ("tests", "feature_roles"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    parts[0].repartition(3).write.parquet(f"{scratch}/trials.parquet")
    first = queries.stream_clean_trials(spark, scratch).count()
    assert first == queries.clean_trials(spark, scratch).count()
    parts[1].write.mode("append").parquet(f"{scratch}/trials.parquet")
    assert first < queries.stream_clean_trials(spark, scratch).count() == queries.clean_trials(spark, scratch).count()
    clean = queries.clean_trials(spark, scratch)
    if "reason" in clean.columns:
        assert clean.where("reason = 'why' and status = 's'").count() == clean.count()


def test_streams_read_a_table_of_one_file_or_of_a_folder(spark, small_dir, scratch):
    import glob
    import shutil
    for name in ("trials", "tests", "feature_roles"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.repartition(2).write.parquet(f"{scratch}/folder/{name}.parquet")
        table.coalesce(1).write.parquet(f"{scratch}/parts/{name}")
        os.makedirs(f"{scratch}/file", exist_ok=True)
        shutil.copy(glob.glob(f"{scratch}/parts/{name}/*.parquet")[0], f"{scratch}/file/{name}.parquet")
    for form in ("file", "folder"):
        folder = f"{scratch}/{form}"
        assert_same_rows(spark_to_pandas(queries.stream_clean_trials(spark, folder)), spark_to_pandas(queries.clean_trials(spark, folder)))
        assert_same_rows(spark_to_pandas(queries.stream_arm_summary(spark, folder)), spark_to_pandas(queries.per_test_arm_summary(spark, folder)), rel=1e-12)
