"""Current-record selection and validation on small built records with odd rows."""

import datetime as dt

import pytest

from upshot.operators import cleaning
from upshot.sources.schemas import TRIALS_SCHEMA, Roles
from upshot.sources.tables import MissingColumnsError, load_experiment

NAN = float("nan")


def rec(unit, day, treatment=1, visit=0, conversion=0, f0=1.0, source="a.csv"):
    feats = [f0] + [float(i) for i in range(1, 12)]
    t = dt.datetime(2026, 3, day)
    return (unit, 7, *feats, treatment, visit, conversion, t, t, source)


@pytest.fixture()
def trials(spark):
    rows = [
        rec(1, 2), rec(1, 2),                      # delivered twice, identical
        rec(2, 2, visit=0), rec(2, 5, visit=1),    # re-sent with a corrected outcome
        rec(3, 2), rec(3, 6, treatment=2),          # later invalid record withdraws the unit
        rec(4, 2, treatment=None), rec(4, 3),       # earlier invalid, current valid
        rec(5, 2, f0=NAN),                          # NaN feature
        rec(6, 4, visit=None, f0=None),             # first failing column is visit
    ]
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


def test_clean_keeps_current_valid_records(trials):
    out = {r["unit_id"]: r for r in cleaning.clean_trials(trials).collect()}
    assert sorted(out) == [1, 2, 4]
    assert out[2]["visit"] == 1


def test_quarantine_names_first_failing_column(trials):
    out = {r["unit_id"]: r["reason"] for r in cleaning.quarantined_trials(trials).collect()}
    assert out == {3: "treatment", 5: "f0", 6: "visit"}


def test_every_unit_in_exactly_one_output(trials):
    clean = {r["unit_id"] for r in cleaning.clean_trials(trials).collect()}
    bad = {r["unit_id"] for r in cleaning.quarantined_trials(trials).collect()}
    assert not clean & bad and clean | bad == {1, 2, 3, 4, 5, 6}


def test_validation_counts_stored_rows(trials):
    out = {r["column_name"]: r for r in cleaning.validate_experiment(trials).collect()}
    assert out["treatment"]["n_rows"] == 10
    assert (out["treatment"]["n_null"], out["treatment"]["n_invalid"]) == (1, 1)
    assert (out["f0"]["n_null"], out["f0"]["n_invalid"], out["f0"]["ok"]) == (1, 1, False)
    assert out["f5"]["ok"] is True


def test_missing_role_columns_are_named(spark, trials, scratch):
    path = f"{scratch}/partial"
    trials.drop("visit", "f3").write.parquet(path)
    with pytest.raises(MissingColumnsError) as err:
        load_experiment(spark, path, Roles())
    assert err.value.missing == ["f3", "visit"]


def test_csv_source_with_declared_schema(spark, trials, scratch):
    path = f"{scratch}/csv"
    trials.drop("exposed_at", "loaded_at").write.option("header", "true").csv(path)
    df = load_experiment(spark, path, Roles(), fmt="csv")
    assert dict(df.dtypes)["treatment"] == "int" and df.count() == 10
