"""A streaming upsert of exposure records into a log of current records.

Each micro-batch (``foreachBatch``):

1. keeps the latest record per unit within the batch, with its validation reason;
2. looks up what earlier batches stored about these units, reading only the columns that
   decide which record is newer and what it counted;
3. writes the records that are newer (by ``loaded_at``) into the batch's own folder of the
   log: what is written grows with the batch, never with the table;
4. writes the batch's arm-summary deltas: the old contribution of each replaced unit is
   retracted, the new one added.

A batch depends only on the batches before it and overwrites only its own folders, so
replaying it after a stop gives the same tables and counts nothing twice. The current
record of a unit is the one in its last batch. The log holds invalid records too (with
``reason``), so a later invalid record withdraws a unit. Progress lives in the stream
checkpoint under the output folder. Optionally a saved model, loaded once, scores the units
whose current record changed; unchanged units keep their score.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upshot.functions.expressions import invalid_reason
from upshot.session import materialize, path_exists
from upshot.sources.schemas import TRIALS_SCHEMA, Roles
from upshot.sources.tables import MissingColumnsError

BATCH = "batch_id"


def check_source(spark: SparkSession, source_dir: str, glob: str | None, roles: Roles) -> None:
    """Fail naming the role columns absent from the files already in the source folder."""
    reader = spark.read.option("pathGlobFilter", glob) if glob else spark.read
    try:
        stored = reader.parquet(source_dir).columns
    except AnalysisException as error:
        if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):  # no file yet
            return
        raise
    missing = [c for c in roles.all_columns if c not in stored]
    if missing:
        raise MissingColumnsError("trials", missing)


class RecordStream:
    """Keeps ``records`` equal to the current record of every unit seen so far."""

    def __init__(self, out: str, roles: Roles = Roles(), model=None, transform=None,
                 model_name: str | None = None, version_col: str = "loaded_at"):
        self.out = out.rstrip("/")
        self.roles = roles
        self.model = model
        self.transform = transform
        self.model_name = model_name
        self.version_col = version_col

    @property
    def log_path(self) -> str:
        return f"{self.out}/record_log"

    @property
    def deltas_path(self) -> str:
        return f"{self.out}/arm_delta_log"

    def _first(self, df: DataFrame, order: Column) -> DataFrame:
        """The first row of each unit."""
        w = Window.partitionBy(self.roles.id_col).orderBy(order)
        return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

    def _contributions(self, df: DataFrame, sign: int) -> DataFrame:
        r = self.roles
        t = F.col(r.treatment)
        return df.where(F.col("reason").isNull()).select("test_id", F.inline(F.array(*[
            F.struct(F.lit(g).alias("group"), F.lit(sign).alias("dn"), (F.lit(sign) * t).alias("dt"),
                     (F.lit(sign) * F.col(r.outcome)).alias("dv"),
                     (F.lit(sign) * F.col(r.secondary_outcome)).alias("dc"), cond.alias("_in"))
            for g, cond in (("overall", F.lit(True)), ("treated", t == 1), ("control", t == 0))])))\
            .where("_in").drop("_in")

    def _stored(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """What the batches before this one hold about the units of ``incoming``."""
        r = self.roles
        spark = incoming.sparkSession
        schema = T.StructType([*incoming.schema.fields, T.StructField(BATCH, T.LongType())])
        if path_exists(spark, self.log_path):
            log = spark.read.schema(schema).parquet(self.log_path).where(F.col(BATCH) < batch_id)
        else:
            log = spark.createDataFrame([], schema)
        ids = incoming.select(F.col(r.id_col).alias("_id"))
        known = log.select(r.id_col, "test_id", *r.binary, self.version_col, "reason", BATCH) \
            .join(ids, F.col(r.id_col).eqNullSafe(F.col("_id")), "left_semi")
        return self._first(known, F.col(BATCH).desc())

    def _scored(self, changed: DataFrame) -> DataFrame:
        valid = changed.where(F.col("reason").isNull())
        features = self.transform.transform(valid) if self.transform is not None else valid
        return changed.join(self.model.transform(features).select(self.roles.id_col, "tau"), self.roles.id_col, "left")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's newer records and deltas (see the module description)."""
        spark = batch.sparkSession
        r = self.roles
        version = F.col(self.version_col)
        incoming = materialize(self._first(batch.withColumn("reason", invalid_reason(r)), version.desc()))
        if incoming.isEmpty():
            return
        stored = materialize(self._stored(incoming, batch_id))
        known = stored.select(F.col(r.id_col).alias("_id"), F.col(self.version_col).alias("_version"), F.lit(True).alias("_known"))
        newer = F.col("_known").isNull() | (version > F.col("_version")) | (F.col("_version").isNull() & version.isNotNull())
        changed = incoming.join(known, F.col(r.id_col).eqNullSafe(F.col("_id")), "left").where(newer).select(*incoming.columns)
        if self.model is not None:
            changed = self._scored(materialize(changed))
        changed.write.mode("overwrite").parquet(f"{self.log_path}/{BATCH}={batch_id}")
        written = spark.read.schema(changed.schema).parquet(f"{self.log_path}/{BATCH}={batch_id}")
        ids = written.select(F.col(r.id_col).alias("_id"))
        replaced = stored.join(ids, F.col(r.id_col).eqNullSafe(F.col("_id")), "left_semi")
        deltas = self._contributions(written, 1).unionByName(self._contributions(replaced, -1))
        agg = deltas.groupBy("test_id", "group").agg(*[F.sum(c).alias(c) for c in ("dn", "dt", "dv", "dc")])
        agg.coalesce(1).write.mode("overwrite").parquet(f"{self.deltas_path}/{BATCH}={batch_id}")

    def start(self, spark: SparkSession, source_dir: str, glob: str | None = "*.parquet",
              max_files_per_trigger: int | None = None, available_now: bool = True,
              processing_time: str | None = None):
        """Start the stream over parquet files landing in ``source_dir``."""
        check_source(spark, source_dir, glob, self.roles)
        reader = spark.readStream.schema(TRIALS_SCHEMA)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source_dir)
        writer = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.out}/progress")
        writer = writer.trigger(availableNow=True) if available_now and not processing_time \
            else writer.trigger(processingTime=processing_time or "10 seconds")
        return writer.start()

    def run(self, spark: SparkSession, source_dir: str, glob: str | None = "*.parquet",
            max_files_per_trigger: int | None = None) -> None:
        """Process everything available in the source folder, then stop."""
        q = self.start(spark, source_dir, glob, max_files_per_trigger, True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    # readers of the maintained tables

    def records(self, spark: SparkSession) -> DataFrame:
        """The current record of every unit, with the reason if it is invalid.

        A batch holds a unit once, so only a log of several batches is shuffled by unit.
        """
        log = spark.read.parquet(self.log_path)
        batches = {path.rsplit("/", 2)[1] for path in log.inputFiles()}
        return (self._first(log, F.col(BATCH).desc()) if len(batches) > 1 else log).drop(BATCH)

    def clean(self, spark: SparkSession) -> DataFrame:
        """The maintained clean table: current valid records."""
        cols = [f.name for f in TRIALS_SCHEMA.fields]
        return self.records(spark).where(F.col("reason").isNull()).select(*cols)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """The maintained quarantine: units whose current record is invalid."""
        return self.records(spark).where(F.col("reason").isNotNull()).select(
            "unit_id", "test_id", "loaded_at", "source_file", "reason")

    def scores(self, spark: SparkSession) -> DataFrame:
        """The maintained scores of the clean units, when the stream scores with a model."""
        r = self.roles
        return self.records(spark).where(F.col("reason").isNull()).select(
            r.id_col, F.lit(self.model_name).alias("model"), "tau")

    def arm_summary(self, spark: SparkSession, tests: DataFrame) -> DataFrame:
        """Per test and group: units and rates from the summed deltas of all batches."""
        grid = tests.select("test_id").distinct().withColumn(
            "group", F.explode(F.array(*[F.lit(g) for g in ("overall", "treated", "control")])))
        if path_exists(spark, self.deltas_path):
            sums = spark.read.parquet(self.deltas_path).groupBy("test_id", "group").agg(
                *[F.sum(c).alias(c) for c in ("dn", "dt", "dv", "dc")])
            j = grid.join(sums, ["test_id", "group"], "left")
        else:
            j = grid.select("*", *[F.lit(None).cast("long").alias(c) for c in ("dn", "dt", "dv", "dc")])
        n = F.coalesce(F.col("dn"), F.lit(0)).cast("bigint")

        def rate(c: str):
            return F.try_divide(F.col(c).cast("double"), n.cast("double"))

        return j.select("test_id", "group", n.alias("n"), rate("dt").alias("treatment_rate"),
                        rate("dv").alias("visit_rate"), rate("dc").alias("conversion_rate"))
