"""Column expressions: seeded uniforms, validity reasons, safe ratios.

All are built from Spark built-ins so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from upshot.sources.schemas import Roles

TWO_POW_52 = 4503599627370496.0


def uniform(salt: str, id_col: str | Column = "unit_id") -> Column:
    """A uniform number in [0, 1) from the unit id and a salt.

    The first 13 hex digits (52 bits) of md5('<salt>:<id>') divided by 2^52. It depends
    only on the id and the salt, so it is independent of row order and file layout, and
    any engine with md5 reproduces it.
    """
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{salt}:"), idc.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def is_binary(c: str) -> Column:
    """True when the column is 0 or 1; False when null or anything else."""
    return F.coalesce(F.col(c).isin(0, 1), F.lit(False))


def is_finite_value(c: str) -> Column:
    """True when the column is neither null nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def invalid_reason(roles: Roles) -> Column:
    """The first failing column of a record, or null when the record is valid.

    Binary columns are checked first (treatment, outcome, secondary outcome), then the
    features in their declared order.
    """
    expr = None
    checks = [(c, ~is_binary(c)) for c in roles.binary] + \
             [(f, ~is_finite_value(f)) for f in roles.features]
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def nan_to_null(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def rate_diff(y1: Column, n1: Column, y0: Column, n0: Column) -> Column:
    """Difference of two rates, null when either group is empty."""
    return ratio(y1, n1) - ratio(y0, n0)
