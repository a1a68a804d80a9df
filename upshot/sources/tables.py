"""Reading the input tables with declared schemas.

Every reader takes the folder (or URI) that holds the tables; nothing here names a
particular data set. Only the file footer is consulted to find missing columns, so the
check costs no scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from upshot.sources.schemas import SCHEMAS, Roles


class MissingColumnsError(ValueError):
    """Raised when role columns are absent from an input table."""

    def __init__(self, table: str, missing: list[str]):
        self.missing = missing
        super().__init__(f"{table} lacks role columns: {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one parquet table with its declared schema; unknown columns pass through."""
    schema = schema or SCHEMAS.get(name)
    path = table_path(data_dir, name)
    if schema is None:
        return spark.read.parquet(path)
    stored = spark.read.parquet(path).schema
    declared = {f.name: f for f in schema.fields}
    fields = [declared.get(f.name, f) for f in stored.fields]
    return spark.read.schema(T.StructType(fields)).parquet(path)


_ROLES: dict[tuple[str, str], Roles] = {}


def _file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder; fails if there is none."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)


def _stamp(spark: SparkSession, path: str) -> str:
    status = _file_status(spark, path)
    return f"{status.getLen()}:{status.getModificationTime()}"


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file pattern from which a stream reads the table at ``path``.

    A stream watches folders only, so a table of one file is read by name from its parent.
    """
    if _file_status(spark, path).isDirectory():
        return path, None
    folder, _, name = path.rpartition("/")
    return folder or ("/" if path.startswith("/") else "."), name


def read_roles(spark: SparkSession, data_dir: str) -> Roles:
    """Column roles from the ``feature_roles`` table (a small catalogue, collected).

    Remembered per file path and modification stamp, so repeated queries skip the job.
    """
    path = table_path(data_dir, "feature_roles")
    key = (path, _stamp(spark, path))
    if key not in _ROLES:
        rows = read_table(spark, data_dir, "feature_roles").collect()
        _ROLES[key] = Roles.from_rows([r.asDict() for r in rows])
    return _ROLES[key]


def load_experiment(spark: SparkSession, path: str, roles: Roles,
                    fmt: str = "parquet", schema: T.StructType | None = None,
                    table_name: str = "trials") -> DataFrame:
    """Read an experiment table as stored and fail naming every missing role column.

    ``fmt`` is ``parquet``, ``csv`` (with a header) or ``table`` (a catalog table name in
    ``path``). Nothing is filtered, deduplicated or repaired; extra columns pass through.
    """
    schema = schema or SCHEMAS["trials"]
    if fmt == "table":
        df = spark.table(path)
        stored_names = df.columns
    elif fmt == "csv":
        header = spark.read.option("header", "true").csv(path).columns
        stored_names = header
    else:
        stored = spark.read.format(fmt).load(path).schema
        stored_names = stored.fieldNames()
    missing = [c for c in roles.all_columns if c not in stored_names]
    if missing:
        raise MissingColumnsError(table_name, missing)
    declared = {f.name: f for f in schema.fields}
    if fmt == "table":
        return df.select([df[c].cast(declared[c].dataType).alias(c) if c in declared else df[c]
                          for c in stored_names])
    if fmt == "csv":
        fields = [declared.get(c, T.StructField(c, T.StringType())) for c in stored_names]
        return (spark.read.option("header", "true").schema(T.StructType(fields)).csv(path))
    fields = [declared.get(f.name, f) for f in stored.fields]
    return spark.read.format(fmt).schema(T.StructType(fields)).load(path)


def load_trials(spark: SparkSession, data_dir: str, roles: Roles | None = None) -> DataFrame:
    """The stored exposure records of ``data_dir``, checked against the column roles."""
    roles = roles or read_roles(spark, data_dir)
    return load_experiment(spark, table_path(data_dir, "trials"), roles)
