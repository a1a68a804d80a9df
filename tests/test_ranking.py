"""The distributed rank and running totals agree with a single-task window, heavy ties included."""

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from upshot.operators.ranking import ordered_rank, running_totals, top_candidates


@pytest.fixture()
def tied(spark):
    # 90% of the rows share one value; groups of very different sizes
    rows = [(i, "a" if i % 3 else "b", 5.0 if i % 10 else float(i % 97), i % 2) for i in range(1, 3001)]
    return spark.createDataFrame(rows, "unit_id long, g string, v double, y int")


def test_rank_equals_row_number(tied):
    order = [F.col("v").desc(), F.col("unit_id").asc()]
    ours = ordered_rank(tied, order, ["g"]).select("unit_id", "rank").toPandas()
    w = Window.partitionBy("g").orderBy(*order)
    ref = tied.withColumn("rank", F.row_number().over(w)).select("unit_id", "rank").toPandas()
    m = ours.merge(ref, on="unit_id", suffixes=("", "_ref"))
    assert len(m) == 3000 and (m["rank"] == m["rank_ref"]).all()


def test_rank_survives_repartitioning(tied):
    order = [F.col("v").asc(), F.col("unit_id").asc()]
    a = ordered_rank(tied.repartition(3), order).select("unit_id", "rank").toPandas().sort_values("unit_id")
    b = ordered_rank(tied.repartition(11, "v"), order, num_partitions=5).select("unit_id", "rank") \
        .toPandas().sort_values("unit_id")
    assert a["rank"].tolist() == b["rank"].tolist()


def test_running_totals_equal_cumsum(tied):
    order = [F.col("v").desc(), F.col("unit_id").asc()]
    ours = running_totals(tied, order, ["y"], ["g"]).select("unit_id", "y_cum").toPandas()
    pdf = tied.toPandas().sort_values(["g", "v", "unit_id"], ascending=[True, False, True])
    pdf["ref"] = pdf.groupby("g")["y"].cumsum()
    m = ours.merge(pdf[["unit_id", "ref"]], on="unit_id")
    assert (m["y_cum"] == m["ref"]).all()


def test_top_candidates_keep_the_exact_top(spark):
    rows = [(i, float((i * 7919) % 1000) / 10.0, "x" if i % 4 else "y") for i in range(1, 20001)]
    df = spark.createDataFrame(rows, "unit_id long, s double, g string")
    cands = top_candidates(df, "s", 50, ["g"])
    assert cands.count() < 20000
    pdf = pd.DataFrame(rows, columns=["unit_id", "s", "g"]).sort_values(["g", "s", "unit_id"],
                                                                          ascending=[True, False, True])
    top = set(pdf.groupby("g").head(50)["unit_id"])
    assert top <= {r["unit_id"] for r in cands.select("unit_id").collect()}
