"""Declared schemas of the input tables and the column roles of an experiment."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

FEATURES = [f"f{i}" for i in range(12)]

TRIALS_SCHEMA = T.StructType(
    [T.StructField("unit_id", T.LongType()), T.StructField("test_id", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [
        T.StructField("treatment", T.IntegerType()),
        T.StructField("visit", T.IntegerType()),
        T.StructField("conversion", T.IntegerType()),
        T.StructField("exposed_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

UNIT_SCORES_SCHEMA = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

TESTS_SCHEMA = T.StructType([
    T.StructField("test_id", T.LongType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("planned_treated_share", T.DoubleType()),
    T.StructField("cost_per_unit", T.DoubleType()),
    T.StructField("value_per_outcome", T.DoubleType()),
    T.StructField("budget", T.DoubleType()),
])

BUDGET_GRID_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("cost_per_unit", T.DoubleType()),
    T.StructField("value_per_outcome", T.DoubleType()),
])

FEATURE_ROLES_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("is_skewed", T.BooleanType()),
    T.StructField("ordinal", T.IntegerType()),
])

SCHEMAS = {
    "trials": TRIALS_SCHEMA,
    "unit_scores": UNIT_SCORES_SCHEMA,
    "tests": TESTS_SCHEMA,
    "budget_grid": BUDGET_GRID_SCHEMA,
    "feature_roles": FEATURE_ROLES_SCHEMA,
}


@dataclass(frozen=True)
class Roles:
    """Which column plays which part in the experiment."""

    id_col: str = "unit_id"
    features: tuple[str, ...] = tuple(FEATURES)
    treatment: str = "treatment"
    outcome: str = "visit"
    secondary_outcome: str = "conversion"
    skewed: tuple[str, ...] = ("f1", "f3", "f4", "f5", "f7", "f8", "f9", "f10", "f11")
    extra: tuple[str, ...] = field(default_factory=tuple)

    @property
    def binary(self) -> tuple[str, ...]:
        """The 0/1 columns, in the order validation reports them."""
        return (self.treatment, self.outcome, self.secondary_outcome)

    @property
    def all_columns(self) -> tuple[str, ...]:
        return (self.id_col, *self.features, *self.binary)

    @classmethod
    def from_rows(cls, rows) -> "Roles":
        """Build roles from the rows of a ``feature_roles`` table."""
        ordered = sorted(rows, key=lambda r: (r["ordinal"], r["column_name"]))
        by_role: dict[str, list[str]] = {}
        for r in ordered:
            by_role.setdefault(r["role"], []).append(r["column_name"])

        def one(role: str, default: str) -> str:
            return by_role.get(role, [default])[0]

        return cls(
            id_col=one("id", "unit_id"),
            features=tuple(by_role.get("feature", FEATURES)),
            treatment=one("treatment", "treatment"),
            outcome=one("outcome", "visit"),
            secondary_outcome=one("secondary_outcome", "conversion"),
            skewed=tuple(r["column_name"] for r in ordered
                         if r["role"] == "feature" and r["is_skewed"]),
        )
