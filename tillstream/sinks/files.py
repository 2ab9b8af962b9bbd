"""File sinks that survive retries.

``write_batch`` writes one micro-batch to ``<root>/batch_id=<n>`` with
overwrite, so a batch Spark replays after a failure replaces its own earlier
attempt instead of adding rows.  ``read_log`` reads all batches back.

``write_version`` publishes a whole table as ``<root>/version=<n>``; readers
take the newest complete version (one with a ``_SUCCESS`` marker), so a table
is replaced in one step and a failed write is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import join_path, work_folder, write_once


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(join_path(root, f"batch_id={int(batch_id)}"))


def read_log(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All batches of a log; an empty DataFrame of ``schema`` when none exist."""
    if not _exists(spark, root):
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", root).load(root)


def version_path(root: str, version: int) -> str:
    return join_path(root, f"version={int(version):012d}")


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def latest_version_path(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest version holding a ``_SUCCESS`` marker, of those lower than ``before`` if it is given."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(fs_path) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith("version=") and (before is None or int(name[8:]) < before) and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(
                join_path(root, name, "_SUCCESS"))):
            return join_path(root, name)
    return None


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a table to a new work folder and reads it back, so that several steps can use it for the cost of one."""
    path = join_path(work_folder(df.sparkSession, purpose), "table")
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def next_version(spark: SparkSession, root: str) -> int:
    """The number after the newest complete version; 0 for a new table."""
    newest = latest_version_path(spark, root)
    return int(newest.rsplit("=", 1)[1]) + 1 if newest else 0


def _file_system(spark: SparkSession, path: str):
    """The path and its file system, as Spark resolves it."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path, fs_path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    fs_path, fs = _file_system(spark, path)
    return fs.exists(fs_path)


def made_folder(spark: SparkSession, path: str) -> str:
    """Makes sure that a folder exists, as streams that read it require, and returns its path."""
    fs_path, fs = _file_system(spark, path)
    fs.mkdirs(fs_path)
    return path


def _exists(spark: SparkSession, root: str) -> bool:
    """True for a folder that holds something."""
    fs_path, fs = _file_system(spark, root)
    return fs.exists(fs_path) and len(fs.listStatus(fs_path)) > 0
