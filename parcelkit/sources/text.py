"""Headed CSV folders with declared types, and the relational-database reader.

CSV is read with a declared schema (never inferred) and ``FAILFAST``, so a
value that does not parse as its column's type fails the read instead of
becoming null.  Writing and reading keep leading and trailing spaces, quote
with ``"`` and escape quotes by doubling them, so text round-trips unchanged;
an empty field is null and an empty string is written as ``""``.  Text may
hold line breaks, so a file is read whole by one task; files are kept small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_FILE = 1_000_000
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (no index column); the folder must not exist yet."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with the declared schema; unparsable values fail the read."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", "")
        .option("nullValue", "\0")  # stands for a field without quotes and text; no text equals it
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """One database table, read in ``partitions`` parallel ranges of ``partition_column``.

    Spark's range reads cover every row exactly once: the first range is open
    below and also takes nulls, the last is open above.  The address and the
    credentials come in as arguments and are never stored with the job.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column and bounds and partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types (database drivers may widen types)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def bounds_of(df: DataFrame, column: str) -> tuple[int, int] | None:
    """Minimum and maximum of an integer column (one small aggregate), or None when empty."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
    return None if row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def names(schema: T.StructType) -> Sequence[str]:
    return [f.name for f in schema.fields]
