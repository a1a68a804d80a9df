"""Learners recover a planted effect, follow their algebra, and save and load exactly.

The planted campaign: three in five units treated; visits rise with f1, and the treatment
adds an effect that grows with f0 from nothing to 0.6. Few boosting rounds keep the tests
quick.
"""

import time

import pytest
from pyspark.sql import functions as F
from upshot.learners.base import  training_frame, training_partitions


@pytest.fixture(scope="module")
def planted(spark):
    def uniform(name):
        return F.pmod(F.xxhash64("unit_id", F.lit(name)), F.lit(1_000_000)) / 1_000_000

    units = spark.range(2000).withColumnRenamed("id", "unit_id").select(
        "unit_id", (4 * uniform("a") - 2).alias("f0"), (10 * uniform("b")).alias("f1"), (uniform("arm") < 0.6).cast("int").alias("treatment"))
    effect = 0.6 * F.greatest(F.lit(0.0), F.col("f0")) / 2
    chance = 0.05 + 0.02 * F.col("f1") + F.col("treatment") * effect
    return units.withColumn("visit", (uniform("visit") < chance).cast("int")).cache()


KW = {"features": ["f0", "f1"], "max_iter": 10}


def _split_means(scored):
    r = {row["hi"]: row["m"] for row in scored.groupBy((F.col("f0") > 0).alias("hi")).agg(F.avg("tau").alias("m")).collect()}
    return r[True], r[False]


def test_training_partitions_grow_slower_than_the_rows(spark):
    frames = [training_frame(spark.range(n).withColumnRenamed("id", "unit_id"), "unit_id") for n in (5, 30_000, 600_000)]
    assert [frame.rdd.getNumPartitions() for frame in frames] == [1, 3, 24]
    assert [frame.count() for frame in frames] == [5, 30_000, 600_000]
    for frame in frames:
        frame.unpersist()
    assert [training_partitions(n) for n in (24_000_000, 24_000_001, 75_000_000)] == [24, 48, 96]
