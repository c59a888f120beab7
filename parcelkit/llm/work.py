"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.session import work_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder name below the shared checkpoint folder that no other run uses."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back.

    This cuts the lineage with files that outlive any executor, and gives the planner
    the table's real size, so that later joins broadcast it only when it is small.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder in the shared folder that is removed at the end of the block."""
    made = fresh_dir(spark, name)
    try:
        yield made
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_portions(portions: Iterable[DataFrame], path: str) -> DataFrame:
    """Write the ``portions`` of one table to ``path``, one after the other, and return the table as read back.

    Spark removes the shuffle files of each before the next begins, so the disk holds those of one portion only.
    """
    for rows in portions:
        spark, clean = rows.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = spark.conf.get(clean, "false")
        spark.conf.set(clean, "true")
        try:
            rows.write.mode("append").parquet(path)
        finally:
            spark.conf.set(clean, before)
    return spark.read.schema(rows.schema).parquet(path)


def salted_join(rows: DataFrame, few: DataFrame, key: str, spread: str, parts: int = 32) -> DataFrame:
    """Inner join on ``key`` in which the ``rows`` of one key go to up to ``parts`` tasks, by a hash of ``spread``.

    ``few`` holds each key once and is repeated for every part, so it should be much smaller.
    """
    salted = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(parts)))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    return salted.join(few.withColumn("_part", every_part), [key, "_part"]).drop("_part")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]
