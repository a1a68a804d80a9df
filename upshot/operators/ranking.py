"""Exact global ranks and running totals without single-task windows.

A window ordered over a whole group puts the group in one task; with a hot group that
task holds a third of the table. Instead rows are range-partitioned on the full order
(group columns, sort keys, and a unique tie-breaker, so heavy ties are spread too),
sorted within partitions and tagged with their partition and position. That staged
frame is checkpointed, because range bounds are sampled and every later branch must see
the same partitions. Per (group, partition) counts, a table of groups x partitions rows,
become offsets that are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upshot.session import materialize


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _stage(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
           num_partitions: int | None) -> DataFrame:
    keys = [F.col(g).asc() for g in group_cols] + list(order)
    staged = (df.repartitionByRange(_num_partitions(df, num_partitions), *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    return materialize(staged)


def join_small(df: DataFrame, small: DataFrame, on: Sequence[str], most: int = 100_000) -> DataFrame:
    """Inner join with a table that holds a few rows for each group, already materialized.

    It is broadcast only if it has at most ``most`` rows; beyond that Spark chooses the join.
    """
    fits = small.limit(most + 1).count() <= most
    return df.join(F.broadcast(small) if fits else small, list(on))


def _offsets(stats: DataFrame, group_cols: list[str], sums: dict[str, str]) -> DataFrame:
    """Per (group, partition): the totals of all earlier partitions of the group.

    ``stats`` has one row per group and partition. Without group columns it has a row per
    partition, the only case in which one task sees all of it.
    """
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    keep = [c for c in stats.columns if c not in sums.values()]
    return stats.select(*keep, *[F.coalesce(F.sum(src).over(before), F.lit(0)).cast(stats.schema[src].dataType)
                                 .alias(k) for k, src in sums.items()])


def ordered_rank(df: DataFrame, order: Sequence[Column], group_cols: Sequence[str] = (),
                 rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col``: the row number within ``group_cols`` by ``order``.

    ``order`` must be a total order (end it with a unique key). Group columns must not
    be null.
    """
    group_cols = list(group_cols)
    staged = _stage(df, group_cols, order, num_partitions)
    stats = staged.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    offsets = _offsets(stats, group_cols, {"_offset": "_cnt"})
    ranked = staged.join(offsets, group_cols + ["_part"]).drop("_cnt")
    return (ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first")
                                         + F.lit(1)).cast("bigint"))
            .drop("_part", "_pos", "_first", "_offset"))


def running_totals(df: DataFrame, order: Sequence[Column], value_cols: Sequence[str],
                   group_cols: Sequence[str] = (), suffix: str = "_cum",
                   num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` within groups, in ``order``.

    Each partition of the staged order adds up its own rows, batch by batch; the totals of
    earlier partitions become offsets as in :func:`ordered_rank`. The offsets are joined
    after the rows were summed, so the join may reorder them.
    """
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    staged = _stage(df, group_cols, order, num_partitions)
    sums = [f"{c}{suffix}" for c in value_cols]
    schema = T.StructType(staged.schema.fields + [T.StructField(c, T.DoubleType()) for c in sums])

    def cumulate(batches):
        last, carry = None, 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[[*group_cols, "_part"]]
            group = (keys != keys.shift()).any(axis=1).cumsum()
            totals = pdf[value_cols].astype("float64").fillna(0.0).groupby(group).cumsum()
            if last is not None and (keys.iloc[0] == last).all():
                totals[group == 1] += carry
            last, carry = keys.iloc[-1], totals.iloc[-1]
            yield pdf.assign(**{out: totals[c] for out, c in zip(sums, value_cols)})

    summed = staged.mapInPandas(cumulate, schema)
    stats = staged.groupBy(*group_cols, "_part").agg(
        *[F.sum(c).cast("double").alias(f"_s_{c}") for c in value_cols])
    offsets = _offsets(stats, group_cols, {f"_o_{c}": f"_s_{c}" for c in value_cols})
    joined = summed.join(offsets, group_cols + ["_part"])
    totals = {out: F.col(out) + F.col(f"_o_{c}") for out, c in zip(sums, value_cols)}
    return joined.withColumns(totals).drop("_part", "_pos", *[f"_o_{c}" for c in value_cols])


def mean_ranks(df: DataFrame, value_col: str, group_cols: Sequence[str] = (), count_col: str | None = None,
               rank_col: str = "_rank") -> DataFrame:
    """The ascending rank of every distinct value within its group; equal values share their mean rank.

    One row per group and value, with the number of rows that have it (``count_col`` weighs the
    input rows, if given). Ties collapse map-side, so only distinct values are ordered.
    """
    g = list(group_cols)
    weight = F.sum(count_col) if count_col else F.count(F.lit(1))
    counts = df.groupBy(*g, value_col).agg(weight.cast("bigint").alias("_ties"))
    reached = running_totals(counts, [F.col(value_col).asc()], ["_ties"], g)
    return reached.select(*g, value_col, "_ties", (F.col("_ties_cum") - (F.col("_ties") - 1) / 2).alias(rank_col))


# Fractions of a group's rows below the candidate thresholds that one sketch gives.
CANDIDATE_FRACTIONS = [0.25, 0.5, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99, 0.995, 0.998, 0.999]


def top_candidates(df: DataFrame, score_col: str, k: int | str, group_cols: Sequence[str] = (),
                   accuracy: int = 10000) -> DataFrame:
    """Rows that may be among the top ``k`` of their group by ``score_col`` descending.

    A superset of the exact top k, found without sorting the table. One sketch per group
    gives scores at fixed fractions of its rows; the highest of them that should leave k
    rows above it becomes the group's threshold, and a counting pass drops thresholds that
    leave fewer. Groups without a threshold keep all their rows. Ties at the threshold are
    kept, so an exact rank over the candidates equals the rank over all rows. ``k`` is an
    int or a column constant within each group.
    """
    s = F.col(score_col)
    g = list(group_cols)
    limits = df.groupBy(*g).agg(
        F.count(s).alias("_n"), F.max(F.lit(k) if isinstance(k, int) else F.col(k)).cast("bigint").alias("_k"),
        F.percentile_approx(s, CANDIDATE_FRACTIONS, accuracy).alias("_q"))
    share = F.lit(1.0) - (F.col("_k") + 1) / F.col("_n") - 2.0 / accuracy
    reached = F.size(F.filter(F.lit(CANDIDATE_FRACTIONS), lambda f: f <= share))
    limits = limits.where(F.col("_n") > 0).select(*g, "_k", F.get("_q", reached - 1).alias("_t"))

    def beside(right: DataFrame, how: str) -> DataFrame:
        return df.join(right, g, how) if g else df.join(F.broadcast(right), how=how, on=F.lit(True))

    above = beside(limits, "inner").groupBy(*g).agg(
        F.count_if(s >= F.col("_t")).alias("_above"), F.max("_k").alias("_k"), F.max("_t").alias("_t"))
    sound = above.where("_above >= _k").select(*g, "_t")
    return beside(sound, "left").where(F.col("_t").isNull() | (s >= F.col("_t"))).select(*df.columns)
