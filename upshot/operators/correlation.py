"""Correlations of many columns at once, and of the products of features.

With d columns there are d * d / 2 pairs, too many for an expression each. Every task multiplies its
own rows as matrices instead: d * d sums per task, whatever its number of rows. The tasks' matrices are
added up row by row, so no task or driver holds more than one task's share or a few rows of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upshot.operators.diagnostics import long_features
from upshot.operators.ranking import mean_ranks
from upshot.session import materialize
from upshot.sources.schemas import Roles

#: Rows that a task multiplies at a time hold about so many numbers.
NUMBERS_AT_ONCE = 1 << 22
#: Values shared by more than one in so many rows meet their rank by broadcast, the others by shuffle.
FREQUENT = 1000


def _blocks(batches: Iterator[pa.RecordBatch], expand: Callable[[np.ndarray], np.ndarray], width: int) -> Iterator[np.ndarray]:
    """The rows of the column ``values`` as matrices of expanded columns."""
    step = max(1, NUMBERS_AT_ONCE // width)
    for batch in batches:
        rows = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        for at in range(0, len(rows), step):
            yield expand(rows[at : at + step])


def pairwise_correlation(rows: DataFrame, names: Sequence[str], expand: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Pearson correlation of every pair of columns: ``feature_a``, ``feature_b`` and ``r``.

    ``rows`` has one column ``values``, arrays without nulls; ``expand`` turns a matrix of such
    rows into one with a column for each name (by default it is that matrix). The first pass
    takes the means, the second sums centred products. ``r`` is null for a constant column.
    """
    spark, names, width = rows.sparkSession, list(names), len(names)
    expand = expand or (lambda x: x)

    def extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, low, high = 0, np.zeros(width), np.full(width, np.inf), np.full(width, -np.inf)
        for x in _blocks(batches, expand, width):
            count, total, low, high = count + len(x), total + x.sum(axis=0), np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
        if count:
            yield pa.RecordBatch.from_pydict({"i": np.arange(width), "n": np.full(width, count), "total": total, "low": low, "high": high})

    stats = rows.mapInArrow(extent, "i bigint, n bigint, total double, low double, high double").groupBy("i").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), (F.min("low") < F.max("high")).alias("varies")).orderBy("i").collect()
    means = np.array([row["total"] / row["n"] for row in stats])
    varies = np.array([row["varies"] for row in stats], bool)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for x in _blocks(batches, expand, width):
            x = x - means
            total += x.T @ x
        for i in range(width):
            yield pa.RecordBatch.from_pydict({"i": [i], "sums": [total[i, i:]]})

    def added(parts: pa.Table) -> pa.Table:
        total = sum(part.values.to_numpy() for part in parts.column("sums"))
        return pa.table({"i": parts.column("i")[:1], "sums": pa.array([total], pa.list_(pa.float64()))})

    schema = "feature_a string, feature_b string, r double"
    if not stats:
        return spark.createDataFrame([], schema)
    summed = materialize(rows.mapInArrow(products, "i bigint, sums array<double>").groupBy("i").applyInArrow(added, "i bigint, sums array<double>"))
    spread = np.zeros(width)
    for row in summed.select("i", F.get("sums", F.lit(0)).alias("own")).collect():
        spread[row["i"]] = row["own"]

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, sums in zip(batch.column("i").to_pylist(), batch.column("sums")):
                sound = varies[i] & varies[i + 1 :] & (spread[i] * spread[i + 1 :] > 0)
                scale = np.sqrt(np.where(sound, spread[i] * spread[i + 1 :], 1.0))
                r = np.clip(sums.values.to_numpy()[1:] / scale, -1, 1)
                yield pa.RecordBatch.from_pydict({"feature_a": pa.array([names[i]] * len(r), pa.string()), "feature_b": pa.array(names[i + 1 :], pa.string()),
                                                  "r": pa.array(r, pa.float64(), mask=~sound)})

    return summed.mapInArrow(ratios, schema)


def centred_ranks(units: DataFrame, features: Sequence[str], id_col: str = "unit_id") -> DataFrame:
    """Each unit's mean rank for every feature, centred and divided by the number of units, as ``values``.

    Values that many units share would fill one task of a join, but are few, so they are broadcast.
    """
    long = long_features(units, features, [id_col])
    ranks = materialize(mean_ranks(long, "value", ["feature"]))
    n = units.count()
    ranks = ranks.withColumn("_u", (F.col("_rank") - (n + 1) / 2) / n)
    often = F.col("_ties") * FREQUENT > n
    near = long.join(F.broadcast(ranks.where(often).select("feature", "value", "_u")), ["feature", "value"], "left")
    rare = near.where("_u is null").drop("_u").join(ranks.where(~often).select("feature", "value", "_u"), ["feature", "value"])
    ranked = near.where("_u is not null").unionByName(rare)
    columns = [F.max(F.when(F.col("feature") == f, F.col("_u"))).alias(f) for f in features]
    return ranked.groupBy(id_col).agg(*columns).select(F.array(*features).alias("values"))


def redundant_interactions(units: DataFrame, roles: Roles = Roles(), degree: int = 3, threshold: float = 0.5) -> DataFrame:
    """Pairs of interaction terms that nearly repeat each other: |r| of at least ``threshold``.

    A term is a product of one to ``degree`` centred ranks of a unit's features, repetition
    allowed, named like ``f2*f2*f10``; ranks make the result independent of a feature's scale.
    Terms are formed and multiplied inside the tasks and never written.
    """
    features = list(roles.features)
    terms = [c for k in range(1, degree + 1) for c in combinations_with_replacement(range(len(features)), k)]

    def expand(u: np.ndarray) -> np.ndarray:
        return np.column_stack([u[:, list(c)].prod(axis=1) for c in terms])

    pairs = pairwise_correlation(materialize(centred_ranks(units, features, roles.id_col)), ["*".join(features[i] for i in c) for c in terms], expand)
    strong = pairs.where(F.abs("r") >= threshold)
    return strong.select(F.least("feature_a", "feature_b").alias("term_a"), F.greatest("feature_a", "feature_b").alias("term_b"), "r")
