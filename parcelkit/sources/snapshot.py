"""Whole-table snapshots and published tables on a shared file system.

A table counts only when Spark's job commit has written its ``_SUCCESS``
marker, so a run stopped part way leaves nothing that a later run would
trust.  Every write goes to a new version folder and readers take the newest
complete one, so a stopped write leaves the previous complete table in place,
and no write ever removes an existing folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    return exists(spark, path.rstrip("/") + "/" + SUCCESS)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def cached_table(
    spark: SparkSession, root: str, build: Callable[[], DataFrame], schema: T.StructType | None = None
) -> DataFrame:
    """Rows of the complete snapshot below ``root``; without one, build it, write it and read it back.

    The snapshot never expires: while a complete version exists, ``build`` is
    not called and its sources are not read.  A write stopped part way leaves
    a version without ``_SUCCESS``, which is never read, so the next run
    builds a new one.
    """
    if latest_version(spark, root) is None:
        publish_table(build(), root)
    return read_published(spark, root, schema)


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A short name for the files below ``paths`` that changes with any file's path, size or change time.

    Spark lists the files; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return str(files.agg(mark).first()[0]).lower()


def new_version() -> str:
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version below ``root``, or None."""
    root = root.rstrip("/")
    for name in reversed(list_dirs(spark, root)):
        if name.startswith("v") and is_complete(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def publish_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version below ``root`` and return its path.

    Readers of :func:`read_published` see either the previous complete version
    or this one, never a partial write.
    """
    path = f"{root.rstrip('/')}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_published(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete table below {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
