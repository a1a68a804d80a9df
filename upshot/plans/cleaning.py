"""The cleaning job: one pass from raw exposure records to the clean and quarantine tables.

The current record of every unit is written once, partitioned by status
('clean' or 'quarantine'), with the first failing column beside it. Readers of either
table touch only its partition; every later query starts from the written clean table
instead of deduplicating raw records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upshot.operators import cleaning
from upshot.plans.store import mark_done
from upshot.sources.schemas import Roles


def clean_job(spark: SparkSession, trials: DataFrame, roles: Roles, out: str) -> str:
    """Write the current record of every unit under ``out/records``, partitioned by status."""
    current = cleaning.current_records(trials, roles)
    status = F.when(F.col(cleaning.REASON).isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    current.withColumn(cleaning.STATUS, status).write.mode("overwrite").partitionBy(cleaning.STATUS).parquet(f"{out}/records")
    mark_done(spark, out)
    return out


def read_clean(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """The clean table: current valid records, only the clean partition is read."""
    records = spark.read.parquet(f"{out}/records").where(F.col(cleaning.STATUS) == "clean")
    return records.select(*columns)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine table: units whose current record is invalid, with the reason."""
    records = spark.read.parquet(f"{out}/records").where(F.col(cleaning.STATUS) == "quarantine")
    return records.select(*cleaning.QUARANTINE_COLUMNS, F.col(cleaning.REASON).alias("reason"))
