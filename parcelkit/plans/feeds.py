"""Feeds into kept tables: sale validation, parcel upserts, incremental acquire, CSV exchange.

Keyed tables are kept as a compacted base plus a log of committed delta
folders (:class:`parcelkit.sources.keyed.KeyedLog`): a merge writes only the
batch, a stopped write leaves nothing that is read, and running a merge again
after a stop neither loses nor doubles a batch.  Every merge is idempotent (a
keyed maximum), so re-applying a batch changes nothing.  The validated sale
table and exports are whole published versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.relational import likely_in
from parcelkit.plans import recipe
from parcelkit.session import source_tag, work_dir
from parcelkit.sources.keyed import KeyedLog
from parcelkit.sources.snapshot import new_version, publish_table, read_published
from parcelkit.sources.tables import (
    PROPERTY_SCHEMA,
    SALE_SCHEMA,
    read_lookups,
    read_properties,
    table_path,
)
from parcelkit.sources.text import read_csv, write_csv

# ---------------------------------------------------------------- sale validation

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def sale_problems(sales: DataFrame) -> Column:
    """The first reason a sale row is invalid, or null when it is valid."""
    d = F.col("transactiondate")
    parsed = F.try_to_date(d, "yyyy-MM-dd")
    real_date = d.rlike(DATE_PATTERN) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == d)
    return (
        F.when(F.col("id").isNull(), F.lit("missing id"))
        .when(F.col("parcelid").isNull(), F.lit("missing parcelid"))
        .when(d.isNull(), F.lit("missing transactiondate"))
        .when(~real_date, F.lit("transactiondate is not a real YYYY-MM-DD date"))
    )


def validate_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid sales once per id, invalid rows with a ``reason``)."""
    tagged = sales.withColumn("reason", sale_problems(sales))
    valid = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["id"])
    invalid = tagged.where(F.col("reason").isNotNull())
    return valid, invalid


def ingest_sales_to(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Validate the raw sale table, publish the valid and quarantined rows, return the valid ones."""
    raw = spark.read.schema(SALE_SCHEMA).parquet(table_path(source_dir, "predictions_2017"))
    valid, invalid = validate_sales(raw)
    publish_table(invalid, f"{root}/quarantine")
    publish_table(valid, f"{root}/sales")
    return read_published(spark, f"{root}/sales", SALE_SCHEMA)


def ingest_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_sales_to(spark, source_dir, work_dir(spark, "tables", source_tag(source_dir), "ingest"))


# ---------------------------------------------------------------- parcel upserts


def newest_assessment(rows: DataFrame) -> DataFrame:
    """One row per parcelid: the largest assessmentyear (null lowest), then the largest id."""
    from parcelkit.operators.relational import latest_per_key

    return latest_per_key(rows, "parcelid", [F.col("assessmentyear").desc_nulls_last(), F.col("id").desc()])


def parcel_table(spark: SparkSession, root: str) -> KeyedLog:
    """The current-parcel table kept at ``root``: per parcelid the newest assessment."""
    return KeyedLog(spark, root, PROPERTY_SCHEMA, ["parcelid"], [F.col("assessmentyear").desc_nulls_last(), F.col("id").desc()])


def merge_parcels(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of parcel rows into the table kept at ``root`` and return the current table.

    Only the batch is written; values are kept exactly as delivered (NaN stays NaN).
    """
    table = parcel_table(spark, root)
    table.append(batch)
    return table.current()


def merge_parcel_batches(spark: SparkSession, root: str, batches: list[DataFrame]) -> DataFrame:
    table = parcel_table(spark, root)
    for b in batches:
        table.append(b)
    return table.current()


# ---------------------------------------------------------------- incremental acquire


def acquired_table(spark: SparkSession, root: str) -> KeyedLog:
    """The acquired table kept at ``root``: per parcelid the row of its winning 2017 sale."""
    return KeyedLog(spark, root, recipe.ACQUIRED_SCHEMA, ["parcelid"], [F.col("transactiondate").desc(), F.col("sale_id").desc()])


def merge_sale_batch(spark: SparkSession, source_dir: str, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of sales into the acquired table kept at ``root``; return the current table.

    The batch's winning 2017 sale per parcel is joined to its parcel row and
    lookups exactly as the full acquire does, and only those rows are written;
    a stored parcel row is superseded only when the new sale wins (later date,
    then larger sale id).

    The batch is written first.  Its size is then known, and a small one is
    sent to the parcels instead of shuffling them.  For a large one, parcels
    that it can't hold are left out before the shuffle.
    """
    arrived = f"{root.rstrip('/')}/arrived"
    publish_table(batch.select(*SALE_SCHEMA.fieldNames()), arrived)
    batch = read_published(spark, arrived, SALE_SCHEMA)
    fresh = recipe.acquire(likely_in(read_properties(spark, source_dir), batch, "parcelid"), batch, read_lookups(spark, source_dir))
    table = acquired_table(spark, root)
    table.append(fresh)
    return table.current()


# ---------------------------------------------------------------- CSV exchange


def read_acquired_csv(spark: SparkSession, path: str) -> DataFrame:
    """The acquired table from a headed CSV folder, with its declared types."""
    return read_csv(spark, path, recipe.ACQUIRED_SCHEMA)


def clean_to_csv(clean: DataFrame, root: str) -> DataFrame:
    """Write the clean table as a new headed CSV version below ``root``; return the rows read back."""
    path = f"{root.rstrip('/')}/{new_version()}"
    write_csv(clean, path)
    return read_csv(clean.sparkSession, path, recipe.CLEAN_SCHEMA)


def csv_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_dir(spark, "exports", source_tag(source_dir), "clean_parcels_csv")
    return clean_to_csv(recipe.clean_parcels(spark, source_dir), root)


# The validated sale table in plain SQL (DuckDB dialect): real YYYY-MM-DD dates, keys present, once per id.
VALID_SALES_SQL = (
    "SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017 "
    "WHERE id IS NOT NULL AND parcelid IS NOT NULL AND regexp_full_match(transactiondate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND strftime(try_strptime(transactiondate, '%Y-%m-%d'), '%Y-%m-%d') = transactiondate"
)
