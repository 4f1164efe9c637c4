"""Durable storage for results, resumable jobs and stream progress.

Everything is written under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster). When that
setting is absent, a local session gets a fresh folder of its own, and a
cluster uses its warehouse, which all its machines share.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local folder only when unset."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return os.path.dirname(current.get())
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="copyaudit-")
    else:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/copyaudit-state"
    spark.sparkContext.setCheckpointDir(root)
    return root


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _contents(spark: SparkSession, folder: str) -> str:
    """Names, sizes and change times of the tables in ``folder``."""
    fs, path = _file_system(spark, folder)
    if not fs.exists(path):
        return ""
    return "\n".join(sorted(f"{f.getPath().getName()} {fs.getContentSummary(f.getPath()).getLength()} "
                            f"{f.getModificationTime()}" for f in fs.listStatus(path)))


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's stored state, distinct for each set of input folders and for what they hold now.

    When a table changes, the job starts afresh instead of returning what it stored before.
    """
    known = "\x00".join(f"{i}\n{_contents(spark, i)}" for i in inputs)
    return f"{storage_root(spark).rstrip('/')}/copyaudit/{job}/{hashlib.sha256(known.encode()).hexdigest()[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes to."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
