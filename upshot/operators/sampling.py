"""Seeded, exact-size sampling and splits that depend only on the unit id and a seed.

Each unit gets a uniform from md5('<purpose><seed>:<id>'); a sample or quota takes the
units with the smallest uniforms (ties by id). Because uniforms are uniform, a
threshold slightly above quota / size keeps a small superset of the winners, checked
by one counting pass, so only those candidates are ranked exactly; the rest never
shuffle. Quotas come from a handful of strata counts on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upshot.functions.expressions import uniform
from upshot.operators.ranking import ordered_rank
from upshot.sources.schemas import Roles


def sample_uniform(purpose: str, seed: int, id_col: str = "unit_id"):
    return uniform(f"{purpose}{seed}", id_col)


def largest_remainder(total: int, weights: Sequence[int]) -> list[int]:
    """Share ``total`` in proportion to ``weights``; leftovers go to the largest remainders.

    Ties between remainders go to the earlier weight. Integer arithmetic, so exact.
    """
    n = sum(weights)
    if n == 0 or total == 0:
        return [0] * len(weights)
    base = [total * w // n for w in weights]
    rem = [(total * w) % n for w in weights]
    left = total - sum(base)
    order = sorted(range(len(weights)), key=lambda i: (-rem[i], i))
    for i in order[:left]:
        base[i] += 1
    return base


def _rank_within(df: DataFrame, u_col: str, group_cols: Sequence[str], quota_col: str,
                 id_col: str) -> DataFrame:
    """Exact rank by (u, id) within groups for rows that can be within the group quota.

    Rows whose uniform is above a per-group threshold get a null rank: they cannot be
    among the first ``quota`` rows (the threshold is verified to keep at least that many).
    """
    g = list(group_cols)
    spark = df.sparkSession
    sizes = df.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), F.max(quota_col).alias("_quota")).collect()
    thresholds = []
    for r in sizes:
        n, q = r["_n"], r["_quota"] or 0
        t = 1.0 if q >= n else min(1.0, (q + 6.0 * math.sqrt(q) + 16.0) / n)
        thresholds.append([*(r[c] for c in g), t, q])
    schema = T.StructType(list(df.select(*g).schema.fields) + [
        T.StructField("_thr", T.DoubleType()), T.StructField("_q", T.LongType())])
    thr = spark.createDataFrame(thresholds, schema) if g else None
    if g:
        with_t = df.join(F.broadcast(thr), g, "left")
    else:
        with_t = df.withColumn("_thr", F.lit(thresholds[0][0] if thresholds else 1.0))
    # verify: at least quota rows fall under each threshold
    if g:
        kept = with_t.where(F.col(u_col) <= F.col("_thr")).groupBy(*g).count().collect()
        kept_map = {tuple(r[c] for c in g): r["count"] for r in kept}
        fixed = [[*row[:-2], 1.0 if kept_map.get(tuple(row[:-2]), 0) < row[-1] else row[-2], row[-1]]
                 for row in thresholds]
        thr = spark.createDataFrame(fixed, schema)
        with_t = df.join(F.broadcast(thr), g, "left")
    else:
        q = thresholds[0][-1] if thresholds else 0
        if with_t.where(F.col(u_col) <= F.col("_thr")).count() < q:
            with_t = df.withColumn("_thr", F.lit(1.0))
    cands = with_t.where(F.col(u_col) <= F.col("_thr")).drop("_thr", "_q")
    rest = with_t.where(F.col(u_col) > F.col("_thr")).drop("_thr", "_q").withColumn(
        "_rank", F.lit(None).cast("bigint"))
    ranked = ordered_rank(cands, [F.col(u_col).asc(), F.col(id_col).asc()], g, "_rank")
    return ranked.unionByName(rest)


def subsample(units: DataFrame, n: int = 2_000_000, seed: int = 42, id_col: str = "unit_id") -> DataFrame:
    """Exactly min(n, count) distinct units, chosen by seeded uniform; all when count <= n."""
    total = units.count()
    if total <= n:
        return units
    u = units.withColumn("_u", sample_uniform("sample", seed, id_col)).withColumn("_quota", F.lit(n))
    ranked = _rank_within(u, "_u", [], "_quota", id_col)
    return ranked.where(F.col("_rank") <= n).drop("_u", "_quota", "_rank")


def split_counts(n: int, test_size: float, val_size: float) -> tuple[int, int]:
    """n_test = ceil(test n); n_val = ceil(val / (1 - test) * (n - n_test)), in doubles."""
    n_test = math.ceil(test_size * n)
    n_val = math.ceil(val_size / (1 - test_size) * (n - n_test)) if val_size > 0 else 0
    return int(n_test), int(n_val)


def stratified_split(units: DataFrame, roles: Roles = Roles(), test_size: float = 0.2,
                     val_size: float = 0.1, seed: int = 42, strata: Sequence[str] | None = None,
                     id_col: str | None = None) -> DataFrame:
    """Add ``split`` ('train', 'val', 'test') preserving the joint share of the strata.

    Test quotas are n_test * n_s / n by largest remainder (ties in stratum order);
    validation quotas are cut the same way from what remains. Within a stratum the units
    with the smallest seeded uniforms fill test, then validation.
    """
    id_col = id_col or roles.id_col
    strata = list(strata if strata is not None else [roles.treatment, roles.outcome])
    counts = units.groupBy(*strata).count().collect()
    counts = sorted(counts, key=lambda r: tuple((r[c] is None, r[c]) for c in strata))
    n = sum(r["count"] for r in counts)
    n_test, n_val = split_counts(n, test_size, val_size)
    sizes = [r["count"] for r in counts]
    q_test = largest_remainder(n_test, sizes)
    q_val = largest_remainder(n_val, [s - t for s, t in zip(sizes, q_test)])
    spark = units.sparkSession
    key_fields = list(units.select(*strata).schema.fields)
    quota_schema = T.StructType(key_fields + [T.StructField("_qt", T.LongType()),
                                              T.StructField("_qv", T.LongType()),
                                              T.StructField("_quota", T.LongType())])
    quotas = spark.createDataFrame(
        [(*[r[c] for c in strata], qt, qv, qt + qv) for r, qt, qv in zip(counts, q_test, q_val)],
        quota_schema)
    u = units.withColumn("_u", sample_uniform("split", seed, id_col)).join(
        F.broadcast(quotas), strata, "left")
    ranked = _rank_within(u, "_u", strata, "_quota", id_col)
    split = (F.when(F.col("_rank") <= F.col("_qt"), F.lit("test"))
             .when(F.col("_rank") <= F.col("_quota"), F.lit("val")).otherwise(F.lit("train")))
    return ranked.withColumn("split", split).drop("_u", "_qt", "_qv", "_quota", "_rank")


def holdout_split(units: DataFrame, test_size: float = 0.2, seed: int = 42,
                  id_col: str = "unit_id") -> DataFrame:
    """Add ``split``: exactly ceil(test_size n) units are 'test', the rest 'train'."""
    n = units.count()
    n_test = math.ceil(test_size * n)
    u = units.withColumn("_u", sample_uniform("holdout", seed, id_col)).withColumn("_quota", F.lit(n_test))
    ranked = _rank_within(u, "_u", [], "_quota", id_col)
    split = F.when(F.col("_rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_u", "_quota", "_rank")


def hash_folds(units: DataFrame, n_folds: int = 2, seed: int = 42, id_col: str = "unit_id") -> DataFrame:
    """Add ``fold`` in 1..n_folds from a seeded uniform of the id (not exact sizes)."""
    return units.withColumn(
        "fold", (F.floor(sample_uniform("fold", seed, id_col) * n_folds) + 1).cast("int"))
