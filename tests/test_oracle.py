"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from tests.compare import assert_same_rows, run_sql, spark_to_pandas
from upshot import queries
from upshot.operators.sql import available, load_sql

NAMES = available()


@pytest.mark.parametrize("name", ["clean_trials", "quarantined_trials", "validate_experiment", "arm_summary",
                                   "quantile_buckets",
                                  "covariate_balance", "score_quality_report"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    actual = spark_to_pandas(getattr(queries, name)(spark, d))
    assert_same_rows(actual, run_sql(d, load_sql(name)), rel=1e-7, abs_tol=1e-9)
