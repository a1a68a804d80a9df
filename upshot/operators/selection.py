"""Exact order statistics by (value, id) without ranking every row.

To find the row of a feature at rank r by (value, id):

1. a quantile sketch brackets r by two values whose ranks are safely below and above it
   (probabilities r / n -/+ a margin far wider than the sketch's error);
2. one counting pass gives the rows below each bracket and inside it; a bracket that
   misses its rank widens to the whole feature;
3. rows inside a bracket are counted per distinct value (ties collapse map-side) and a
   distributed running count finds the value v at rank r and the position k of the row
   within the rows equal to v;
4. the same three steps over the ids of the rows equal to v find the id at position k.

Every pass turns a unit's row into one short row per feature and compares it with the few
brackets of that feature. Only rows inside a bracket shuffle, so the work that shuffles does
not grow with the tied blocks, which may hold most of the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upshot.operators.ranking import ordered_rank, running_totals

ID_STEPS = 500  # quantiles of the ids in a tied block; a bracket spans three or four steps


@dataclass(frozen=True)
class Bracket:
    """Values ``low`` to ``high`` of a feature that should hold ranks ``first`` and ``last``."""

    feature: str
    low: float
    high: float
    first: int
    last: int
    #: Only rows of this arm count, if given (for all brackets or none).
    arm: int | None = None
    #: Rows with smaller values.
    below: int = 0


def by_position(items: Sequence, position: str) -> Column:
    """The item at a column's 0-based position in a short list of constants."""
    return F.get(F.array(*[F.lit(item) for item in items]), F.col(position))


def feature_values(units: DataFrame, features: Sequence[str], keep: Sequence[Column | str] = ()) -> DataFrame:
    """One row per unit and feature with a value: ``keep``, the feature's position ``_f`` and ``_v``."""
    values = F.posexplode(F.array(*[F.col(f).cast("double") for f in features])).alias("_f", "_v")
    return units.select(*keep, values).where(F.col("_v").isNotNull())


class _Slots:
    """Brackets laid side by side: a row of group ``_g`` is compared with those of its group alone."""

    def __init__(self, brackets: Sequence[Bracket], groups: Sequence[int]):
        members: dict[int, list[int]] = {}
        for number, group in enumerate(groups):
            members.setdefault(group, []).append(number)
        self.members = members
        self.columns = []
        for k in range(max(map(len, members.values()))):
            numbers = [members[g][k] if k < len(members.get(g, ())) else None for g in range(max(members) + 1)]
            low, high = (by_position([None if i is None else float(getattr(brackets[i], end)) for i in numbers], "_g") for end in ("low", "high"))
            value = F.col("_v").cast("double")
            self.columns.append((by_position(numbers, "_g"), value < low, (value >= low) & (value <= high)))

    def inside(self, rows: DataFrame) -> DataFrame:
        """The rows inside a bracket, once for each, with its number ``_t``."""
        held = F.lit(False)
        for _, _, holds in self.columns:
            held = held | F.coalesce(holds, F.lit(False))
        numbers = F.explode(F.array(*[F.when(holds, number) for number, _, holds in self.columns])).alias("_t")
        return rows.where(held).select(*rows.columns, numbers).where(F.col("_t").isNotNull())

    def counts(self, rows: DataFrame) -> dict[int, tuple[int, int]]:
        """{bracket number: (rows below it, rows inside it)}."""
        aggs = []
        for k, (_, below, holds) in enumerate(self.columns):
            aggs += [F.count_if(below).alias(f"below{k}"), F.count_if(holds).alias(f"in{k}")]
        found = {r["_g"]: r for r in rows.groupBy("_g").agg(*aggs).collect()}
        return {number: (found[g][f"below{k}"], found[g][f"in{k}"]) if g in found else (0, 0)
                for g, numbers in self.members.items() for k, number in enumerate(numbers)}


def _at_ranks(rows: DataFrame, brackets: Sequence[Bracket], groups: Sequence[int]) -> dict[tuple[int, int], tuple]:
    """:func:`values_at_ranks` for rows of (group ``_g``, value ``_v``)."""
    checked = []
    counts = _Slots(brackets, groups).counts(rows)
    for number, b in enumerate(brackets):
        below, held = counts[number]
        sound = below < b.first and b.last <= below + held
        checked.append(replace(b, below=below) if sound else replace(b, low=-math.inf, high=math.nan))  # NaN sorts last
    per_value = _Slots(checked, groups).inside(rows).groupBy("_t", "_v").agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(per_value, [F.col("_v").asc()], ["_c"], ["_t"])
    reach = by_position([b.below for b in checked], "_t") + F.col("_c_cum").cast("bigint")
    wanted = F.array_distinct(F.array(*[by_position([getattr(b, end) for b in checked], "_t").cast("bigint") for end in ("first", "last")]))
    ahead = cum.select("_t", "_v", wanted.alias("_ranks"), reach.alias("_reach"), (reach - F.col("_c")).alias("_ahead"))
    hit = F.explode(F.filter("_ranks", lambda rank: (F.col("_reach") >= rank) & (F.col("_ahead") < rank)))
    return {(r["_t"], r["rank"]): (r["_v"], r["rank"] - r["_ahead"]) for r in ahead.select("_t", "_v", "_ahead", hit.alias("rank")).collect()}


def values_at_ranks(units: DataFrame, brackets: Sequence[Bracket], arm_col: str | None = None) -> dict[tuple[int, int], tuple[float, int]]:
    """{(bracket number, rank): (value, place among the rows equal to it)}, from place 1."""
    if not brackets:
        return {}
    features, arms = (list(dict.fromkeys(getattr(b, name) for b in brackets)) for name in ("feature", "arm"))
    arm = F.lit(0) if arms == [None] else F.array_position(F.array(*map(F.lit, arms)), F.col(arm_col)).cast("int") - 1
    rows = feature_values(units, features, [arm.alias("_a")]).where(F.col("_a") >= 0)
    rows = rows.select((F.col("_f") * len(arms) + F.col("_a")).alias("_g"), "_v")
    return _at_ranks(rows, brackets, [features.index(b.feature) * len(arms) + arms.index(b.arm) for b in brackets])


def _ids_at_places(ids: DataFrame, places: Sequence[tuple[int, int]]) -> list:
    """The id at each (block, place from 1) among rows of (block ``_g``, id ``_v``); null ids come first."""
    if not isinstance(ids.schema["_v"].dataType, T.NumericType):
        ranked = ordered_rank(ids, [F.col("_v").asc()], ["_g"], "_r")
        wanted = F.array(*[F.struct(F.lit(g).alias("g"), F.lit(place).cast("bigint").alias("place")) for g, place in places])
        chosen = ranked.where(F.array_contains(wanted, F.struct(F.col("_g").alias("g"), F.col("_r").alias("place"))))
        found = {(r["_g"], r["_r"]): r["_v"] for r in chosen.collect()}
        return [found[key] for key in places]
    steps = [i / ID_STEPS for i in range(ID_STEPS + 1)]
    blocks = {r["_g"]: r for r in ids.groupBy("_g").agg(F.count("_v").alias("n"), F.count_if(F.col("_v").isNull()).alias("nulls"),
                                                        F.percentile_approx("_v", steps, 10_000).alias("q")).collect()}
    out, brackets, groups, numbers = [None] * len(places), [], [], []
    for number, (g, place) in enumerate(places):
        place -= blocks[g]["nulls"]
        if place > 0:
            at = place * ID_STEPS // blocks[g]["n"]
            low, high = blocks[g]["q"][max(0, at - 1)], blocks[g]["q"][min(ID_STEPS, at + 2)]
            brackets.append(Bracket("id", low, high, place, place))
            groups.append(g)
            numbers.append(number)
    found = _at_ranks(ids, brackets, groups) if brackets else {}
    for i, number in enumerate(numbers):
        out[number] = found[i, brackets[i].first][0]
    return out


def rows_at_ranks(units: DataFrame, features: Sequence[str], ranks_for: Callable[[int], list[tuple[int, float]]],
                  id_col: str = "unit_id", accuracy: int = 10000, margin: float = 0.002) -> dict[str, list[tuple[float, int]]]:
    """(value, id) at chosen ranks of each feature by (value, id), exactly; nulls are left out.

    ``ranks_for(n)`` lists (rank, approximate fraction) pairs for n values; the fractions let
    one pass take both the counts and the quantile sketches.
    """
    fractions = sorted({f for _, f in ranks_for(10**9)})
    probs = sorted({min(1.0, max(0.0, f + s * margin)) for f in fractions for s in (-1, 1)})
    first = units.agg(*[F.count(f).alias(f"{f}__n") for f in features],
                      *[F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f"{f}__q") for f in features]).first()
    brackets = []
    for f in features:
        for rank, fraction in ranks_for(first[f"{f}__n"]):
            low, high = (first[f"{f}__q"][probs.index(min(1.0, max(0.0, fraction + s * margin)))] for s in (-1, 1))
            brackets.append(Bracket(f, low, high, rank, rank))
    found = values_at_ranks(units, brackets)
    out: dict[str, list[tuple[float, int]]] = {f: [] for f in features}
    if not brackets:
        return out
    at = [(b.feature, *found[i, b.first]) for i, b in enumerate(brackets)]
    blocks = list(dict.fromkeys((f, value) for f, value, _ in at))
    tied = _Slots([Bracket(f, value, value, 1, 1) for f, value in blocks], [features.index(f) for f, _ in blocks])
    rows = feature_values(units, features, [F.col(id_col).alias("_id")]).withColumnRenamed("_f", "_g")
    ids = tied.inside(rows).select(F.col("_t").alias("_g"), F.col("_id").alias("_v"))
    chosen = _ids_at_places(ids, [(blocks.index((f, value)), place) for f, value, place in at])
    for (f, value, _), unit in zip(at, chosen):
        out[f].append((value, unit))
    return out
