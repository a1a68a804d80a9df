"""Shared pieces of the learners: base-model factories, feature vectors, persistence."""

from __future__ import annotations

import importlib
import json
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Boosted-tree settings of the published analysis: depth 3, rate 0.1, row and column
# sample 0.8, 100 rounds.
BOOSTING = {"maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 0.8,
            "featureSubsetStrategy": "0.8", "maxIter": 100}


def boosted_classifier(label: str, features: str = "features", weight: str | None = None,
                       seed: int = 42, **overrides) -> GBTClassifier:
    params = {**BOOSTING, **overrides}
    clf = GBTClassifier(labelCol=label, featuresCol=features, lossType="logistic", seed=seed, **params)
    if weight:
        clf.setWeightCol(weight)
    return clf


def boosted_regressor(label: str, features: str = "features", seed: int = 42, **overrides) -> GBTRegressor:
    params = {**BOOSTING, **overrides}
    return GBTRegressor(labelCol=label, featuresCol=features, lossType="squared", seed=seed, **params)


def forest_classifier(label: str, features: str = "features", num_trees: int = 48,
                      max_depth: int = 10, seed: int = 42, cache_nodes: bool = False) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=label, featuresCol=features, numTrees=num_trees,
                                  maxDepth=max_depth, seed=seed, cacheNodeIds=cache_nodes)


def logistic(label: str, features: str = "features") -> LogisticRegression:
    """Unpenalized maximum-likelihood logistic regression with an intercept."""
    return LogisticRegression(labelCol=label, featuresCol=features, regParam=0.0,
                              elasticNetParam=0.0, maxIter=1000, tol=1e-9, standardization=True)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Feature vector column; invalid values become NaN rather than failing scoring."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def p1(col: str) -> Column:
    """Probability of the positive class from a probability vector column."""
    return vector_to_array(F.col(col))[1]


ROWS_PER_TRAINING_PARTITION = 10_000
MOST_ROWS_PER_TRAINING_PARTITION = 1_000_000
EVEN_PARTITIONS = 24  # divides evenly among 4, 6, 8, 12 or 24 cores


def training_partitions(rows: int) -> int:
    """Partitions of a training frame of ``rows`` rows.

    Every level of every tree sends histograms from each partition, whatever its size, so
    their shuffles and tasks grow with the partitions. Small frames get one for each 10k
    rows up to 24; larger ones keep 24 until each holds a million rows, then 24 more at a time.
    """
    small = max(1, math.ceil(rows / ROWS_PER_TRAINING_PARTITION))
    return min(small, EVEN_PARTITIONS * math.ceil(max(rows, 1) / (EVEN_PARTITIONS * MOST_ROWS_PER_TRAINING_PARTITION)))


def forest_partitions(rows: int) -> int:
    """Partitions of a frame for tree learners: half the usual number once that is no longer small.

    The histograms of a forest hold every open node of every tree, so each partition adds
    hundreds of megabytes to the shuffles of a deep one. Boosting starts three jobs a round
    and stores new residuals each time, at a fixed cost for every partition.
    """
    usual = training_partitions(rows)
    return usual if usual < EVEN_PARTITIONS else usual // 2


def check_training_rows(df: DataFrame, features: Sequence[str], binary: Sequence[str]) -> None:
    """Fail, naming the columns, on null features or on labels other than 0 and 1."""
    bad = {c: F.col(c).isNull() for c in features}
    bad |= {c: F.col(c).isNull() | ~F.col(c).isin(0, 1) for c in binary}
    counts = df.agg(*[F.count_if(test).alias(c) for c, test in bad.items()]).first()
    wrong = [c for c in bad if counts[c]]
    if wrong:
        raise ValueError(f"training rows need complete features and labels of 0 or 1; check {', '.join(wrong)}")


def training_frame(df: DataFrame, id_col: str, num_partitions: int | None = None,
                   layout: Callable[[int], int] = training_partitions) -> DataFrame:
    """Hash-partition by id, sort within partitions, and cache for iterative fits.

    Tree learners sample rows per partition, so a fixed layout makes a seeded fit
    repeatable whatever the layout of the input. Unless given, the partition count follows
    the number of rows alone (``layout``), never the cluster's settings.
    """
    if num_partitions:
        return df.repartition(num_partitions, id_col).sortWithinPartitions(id_col).persist()
    source = df.persist()
    frame = source.repartition(layout(source.count()), id_col).sortWithinPartitions(id_col).persist()
    frame.count()
    source.unpersist()
    return frame


def boosting_frame(df: DataFrame, id_col: str, *columns: str, num_partitions: int | None = None) -> DataFrame:
    """Training frame for boosted trees that caches the id and the named columns only."""
    return training_frame(df.select(id_col, *columns), id_col, num_partitions, layout=forest_partitions)


def parallel(tasks: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent fits from concurrent driver threads; Spark runs their jobs side by side."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        return {k: f.result() for k, f in futures.items()}


def class_weight(df: DataFrame, label: str) -> float | None:
    """Negatives over positives of a 0/1 label; None when there are no positives."""
    r = df.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).first()
    return (r["neg"] / r["pos"]) if r["pos"] else None


def with_positive_weight(df: DataFrame, label: str, weight: float | None, out: str = "_w") -> DataFrame:
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(weight or 1.0))).otherwise(F.lit(1.0)))


def _class_path(obj_or_cls) -> str:
    cls = obj_or_cls if isinstance(obj_or_cls, type) else type(obj_or_cls)
    return f"{cls.__module__}.{cls.__qualname__}"


def _load_class(path: str):
    module, _, name = path.rpartition(".")
    return getattr(importlib.import_module(module), name)


class CompositeModel(Model, MLReadable, MLWritable):
    """A model made of named MLlib sub-models plus a JSON-able configuration.

    Saved as a folder: ``metadata.json`` (written through Spark, so any Hadoop path
    works), one sub-folder per sub-model, and optional parquet tables of extra state.
    """

    def __init__(self, submodels: dict[str, Model] | None = None, config: dict | None = None):
        super().__init__()
        self.submodels = submodels or {}
        self.config = config or {}

    def extra_tables(self) -> dict[str, DataFrame]:
        return {}

    def restore_tables(self, tables: dict[str, DataFrame]) -> None:
        return None

    def write(self) -> MLWriter:
        return _CompositeWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CompositeReader(cls)

    def copy(self, extra=None):
        that = type(self)(dict(self.submodels), dict(self.config))
        for name, df in self.extra_tables().items():
            that.restore_tables({name: df})
        return that


class _CompositeWriter(MLWriter):
    def __init__(self, instance: CompositeModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        extras = self.instance.extra_tables()
        meta = {"class": _class_path(self.instance), "config": self.instance.config,
                "submodels": {k: _class_path(m) for k, m in self.instance.submodels.items()},
                "tables": sorted(extras)}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/metadata")
        for name, model in self.instance.submodels.items():
            model.write().overwrite().save(f"{path}/{name}")
        for name, df in extras.items():
            df.write.mode("overwrite").parquet(f"{path}/tables/{name}")


class _CompositeReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> CompositeModel:
        spark = self.sparkSession
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        cls = _load_class(meta["class"])
        subs = {k: _load_class(c).load(f"{path}/{k}") for k, c in meta["submodels"].items()}
        model = cls(subs, meta["config"])
        tables = {name: spark.read.parquet(f"{path}/tables/{name}") for name in meta.get("tables", [])}
        if tables:
            model.restore_tables(tables)
        return model


def load_model(path: str, spark=None) -> CompositeModel:
    """Load any saved learner model, whatever its class."""
    reader = _CompositeReader(CompositeModel)
    if spark is not None:
        reader.session(spark)
    return reader.load(path)
