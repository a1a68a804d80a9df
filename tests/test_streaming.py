"""The streaming cleaner ends with the batch result, in any arrival order, across restarts."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_to_pandas
from upshot.operators import cleaning, diagnostics
from upshot.sources.tables import read_table
from upshot.streaming.records import RecordStream


@pytest.fixture()
def trials(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/trials.parquet")


def _files(trials, folder, seed, parts):
    trials.withColumn("_k", F.rand(seed)).orderBy("_k").drop("_k").repartition(parts).write.parquet(folder)


def test_stream_equals_batch_in_any_order(spark, trials, small_dir, scratch):
    _files(trials, f"{scratch}/in", 3, 6)
    s = RecordStream(f"{scratch}/out")
    s.run(spark, f"{scratch}/in", max_files_per_trigger=2)
    assert_same_rows(spark_to_pandas(s.clean(spark)), spark_to_pandas(cleaning.clean_trials(trials)))
    assert_same_rows(spark_to_pandas(s.quarantine(spark)), spark_to_pandas(cleaning.quarantined_trials(trials)))
    tests = read_table(spark, small_dir, "tests")
    expected = diagnostics.per_test_arm_summary(cleaning.clean_trials(trials), tests)
    assert_same_rows(spark_to_pandas(s.arm_summary(spark, tests)), spark_to_pandas(expected), rel=1e-12)


def test_restart_counts_nothing_twice(spark, trials, small_dir, scratch):
    half = trials.where(F.col("unit_id") % 2 == 0)
    rest = trials.where(F.col("unit_id") % 2 != 0)
    os.makedirs(f"{scratch}/in")

    def land(df, name):
        df.write.parquet(f"{scratch}/stage/{name}")
        for i, f in enumerate(sorted(glob.glob(f"{scratch}/stage/{name}/*.parquet"))):
            shutil.copy(f, f"{scratch}/in/{name}-{i}.parquet")

    land(half, "a")
    s = RecordStream(f"{scratch}/out")
    s.run(spark, f"{scratch}/in", glob="*.parquet")
    land(rest, "b")
    s2 = RecordStream(f"{scratch}/out")
    s2.run(spark, f"{scratch}/in", glob="*.parquet")
    s2.run(spark, f"{scratch}/in", glob="*.parquet")
    tests = read_table(spark, small_dir, "tests")
    expected = diagnostics.per_test_arm_summary(cleaning.clean_trials(trials), tests)
    assert_same_rows(spark_to_pandas(s2.arm_summary(spark, tests)), spark_to_pandas(expected), rel=1e-12)
    assert_same_rows(spark_to_pandas(s2.clean(spark)), spark_to_pandas(cleaning.clean_trials(trials)))


def test_a_batch_writes_and_counts_only_its_own_units(spark, trials, small_dir, scratch):
    stream = RecordStream(f"{scratch}/out")
    few = trials.where("unit_id % 50 = 1")
    stream.process(trials.where("unit_id % 50 <> 1"), 0)
    for _ in range(2):  # the second call replays the batch, as after a stop
        stream.process(few, 1)
    assert 0 < spark.read.parquet(stream.log_path).where("batch_id = 1").count() == few.select("unit_id").distinct().count()
    stream.process(few, 2)
    assert spark.read.parquet(stream.log_path).where("batch_id = 2").isEmpty()
    tests = read_table(spark, small_dir, "tests")
    expected = diagnostics.per_test_arm_summary(cleaning.clean_trials(trials), tests)
    assert_same_rows(spark_to_pandas(stream.arm_summary(spark, tests)), spark_to_pandas(expected), rel=1e-12)


def test_only_a_log_of_several_batches_is_shuffled(spark, trials, scratch):
    stream = RecordStream(f"{scratch}/out")
    for batch, exchanged in enumerate((False, True)):
        arrived = trials.where(f"unit_id % 2 <= {batch}")
        stream.process(arrived, batch)
        current = stream.clean(spark)
        assert ("Exchange" in current._jdf.queryExecution().executedPlan().toString()) == exchanged
        assert_same_rows(spark_to_pandas(current), spark_to_pandas(cleaning.clean_trials(arrived)))
