"""Writing and reading experiment splits as a Parquet table partitioned by split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_splits(df: DataFrame, path: str, columns: Sequence[str], split_col: str = "split") -> None:
    """Write ``columns`` of every split under ``path/<split_col>=<name>/``, replacing old output.

    Partitioning by split lets a reader of one split touch only its files.
    """
    df.select(*columns, split_col).write.mode("overwrite").partitionBy(split_col).parquet(path)


def read_split(spark: SparkSession, path: str, name: str, columns: Sequence[str],
               split_col: str = "split") -> DataFrame:
    """One split's rows; the filter on the partition column prunes the other splits' files."""
    return spark.read.parquet(path).where(F.col(split_col) == F.lit(name)).select(*columns)
