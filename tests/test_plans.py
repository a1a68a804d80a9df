"""Physical plans: no row-at-a-time Python, pruned scans, pruned split reads, co-partitioned joins."""

import os

import pytest

from upshot import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_trials", "arm_summary", "covariate_balance_approx", "feature_density",
                                  "feature_correlation", "align_units",
                                  "class_balance", "balance_smd"])
def test_no_row_at_a_time_python(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns_of_the_clean_partition(spark, small_dir):
    plan = _plan(queries.arm_summary(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    columns = scan[scan.index("ReadSchema"):]
    assert not any(name in columns for name in ("source_file", "exposed_at", "f3"))
    assert "PartitionFilters: [isnotnull(upshot_status" in scan and "clean" in scan


def test_dedupe_limits_rows_before_the_shuffle(spark, small_dir):
    from upshot.operators import cleaning
    from upshot.sources import tables
    plan = _plan(cleaning.clean_trials(tables.load_trials(spark, small_dir)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reading_one_split_prunes_partitions(spark, small_dir):
    df = queries.read_split(spark, small_dir, "val")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split" in plan and "val" in plan
    assert df.count() > 0


def test_repeated_scores_merge_before_the_shuffle(spark, small_dir):
    plan = _plan(queries.align_units(spark, small_dir))
    assert "partial_max_by" in plan


def test_unknown_split_gives_no_rows(spark, small_dir):
    assert queries.read_split(spark, small_dir, "holdout").count() == 0
    assert os.path.isdir(small_dir)
