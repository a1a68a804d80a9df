"""Where jobs write, and how a later job finds a finished output.

Outputs live under the session's shared checkpoint folder, in a folder named after the
job and a digest of the input table's path, size and modification time. A job writes a
``_DONE`` marker last; a rerun overwrites in place, so a restart after a stop leaves the
same output and no duplicates.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import SparkSession

from upshot.session import path_exists, work_path
from upshot.sources.tables import table_path


def _status(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return "missing"
    summary = fs.getContentSummary(p)
    return f"{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}"


def job_dir(spark: SparkSession, job: str, data_dir: str, *tables: str) -> str:
    """Deterministic output folder of ``job`` for the given input tables."""
    ident = "|".join([data_dir.rstrip("/")] + [f"{t}={_status(spark, table_path(data_dir, t))}"
                                               for t in (tables or ("trials",))])
    digest = hashlib.sha1(ident.encode()).hexdigest()[:16]
    return work_path(spark, job, digest)


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of a stream over ``source``: the same whatever files have landed there since."""
    return work_path(spark, job, hashlib.sha1(source.encode()).hexdigest()[:16])


def is_done(spark: SparkSession, out: str) -> bool:
    return path_exists(spark, f"{out}/_DONE")


def mark_done(spark: SparkSession, out: str) -> None:
    spark.createDataFrame([("done",)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/_DONE")


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def job_lock(out: str) -> threading.Lock:
    """A lock per output folder, so concurrent callers in one process run a job once."""
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(out, threading.Lock())
