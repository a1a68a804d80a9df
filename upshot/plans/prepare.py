"""The preparation job on clean units: subsample, stratified split, shift-and-log, written splits.

Writes under ``out``:

* ``splits/split=<train|val|test>/`` unit id, the transformed features (null where a value
  lies too far below the train range), treatment and outcomes, partitioned so a reader of one
  split touches only its files;
* ``shift_model/`` the fitted transform (shifts learned on train only);
* ``class_weights/`` negatives over positives per outcome on train, as JSON.

Membership depends only on the unit ids and the seed, and every write overwrites, so a
rerun after a stop gives the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upshot.operators import diagnostics, sampling
from upshot.operators.features import ShiftLogModel, ShiftLogTransformer
from upshot.plans.store import mark_done
from upshot.sources.schemas import Roles
from upshot.sources.splits import read_split as read_split_files
from upshot.sources.splits import write_splits

SPLITS = ("train", "val", "test")

CLASS_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("outcome", T.StringType()), T.StructField("negatives", T.LongType()),
    T.StructField("positives", T.LongType()), T.StructField("weight", T.DoubleType())])


def write_class_weights(weights: DataFrame, path: str) -> None:
    """Write the class weights as one small JSON file, replacing old output."""
    weights.coalesce(1).write.mode("overwrite").json(path)


def read_class_weights(spark: SparkSession, path: str) -> DataFrame:
    """Class weights read back with their declared schema."""
    return spark.read.schema(CLASS_WEIGHTS_SCHEMA).json(path)


def outcome_weight(spark: SparkSession, path: str, outcome: str) -> float | None:
    """The saved weight of one outcome (None when it has no positives)."""
    row = read_class_weights(spark, path).where(F.col("outcome") == outcome).first()
    return None if row is None else row["weight"]


def prepare_experiment(spark: SparkSession, units: DataFrame, roles: Roles, out: str,
                       n: int = 2_000_000, seed: int = 42, test_size: float = 0.2,
                       val_size: float = 0.1) -> str:
    """Run the preparation job on clean ``units`` and write its outputs under ``out``."""
    cols = [roles.id_col, *roles.features, *roles.binary]
    sample = sampling.subsample(units.select(*cols), n, seed, roles.id_col)
    split = sampling.stratified_split(sample, roles, test_size, val_size, seed)
    staged = f"{out}/membership"
    split.write.mode("overwrite").parquet(staged)
    split = spark.read.parquet(staged)
    transform = ShiftLogTransformer(skewedCols=list(roles.skewed)).fit(split.where(F.col("split") == "train"))
    transform.write().overwrite().save(f"{out}/shift_model")
    write_splits(transform.unclipped().transform(split), f"{out}/splits", [roles.id_col, *roles.features, *roles.binary])
    train = read_split(spark, out, "train", roles)
    write_class_weights(diagnostics.class_weights(train, roles), f"{out}/class_weights")
    mark_done(spark, out)
    return out


def read_split(spark: SparkSession, out: str, name: str = "test", roles: Roles = Roles()) -> DataFrame:
    """One written split; the partition filter means only its files are read."""
    return read_split_files(spark, f"{out}/splits", name, [roles.id_col, *roles.features, *roles.binary])


def read_model_split(spark: SparkSession, out: str, name: str, roles: Roles = Roles()) -> DataFrame:
    """One written split as models read it: skewed features below the train minimum count as that minimum."""
    return load_shift_model(out).raise_to_range(read_split(spark, out, name, roles))


def read_prepared(spark: SparkSession, out: str, roles: Roles = Roles()) -> DataFrame:
    """All written splits with their split label."""
    return spark.read.parquet(f"{out}/splits").select(roles.id_col, "split", *roles.features, *roles.binary)


def load_shift_model(out: str) -> ShiftLogModel:
    """The fitted shift-and-log transform saved by the preparation job."""
    return ShiftLogModel.load(f"{out}/shift_model")


def split_summary(prepared: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Count, treatment rate and outcome rate of each split; rates 0.0 when empty."""
    spark = prepared.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    per = prepared.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg(roles.treatment).alias("tr"),
                                        F.avg(roles.outcome).alias("yr"))
    j = names.join(per, "split", "left")
    return j.select("split", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce(F.col("tr"), F.lit(0.0)).alias("treatment_rate"),
                    F.coalesce(F.col("yr"), F.lit(0.0)).alias("outcome_rate"))
