"""Structured Streaming jobs over the sale feed.

The feed is a folder of Parquet files that only grows (new files land as
sales arrive).  Each job reads it with the declared sale schema, keeps its
progress and operator state in a checkpoint folder on the shared file system,
and can be stopped and restarted at any point: Spark replays an unfinished
micro-batch from the checkpoint, and every sink write here is either an
exactly-once file-sink append or an idempotent append to a keyed log of
committed folders, so no sale is lost or applied twice.

* :func:`dedup_sales` keeps one row per sale id in streaming state (no
  watermark: a repeat is dropped however late it arrives) and appends new
  sales to a Parquet file sink.
* :func:`latest_sales` keeps each parcel's best 2017 sale as streaming state
  (a ``max`` of ``(date, id, logerror)``) and appends the changed parcels to
  the latest-sale table's log after each micro-batch
  (:class:`parcelkit.sources.keyed.KeyedLog`: O(batch) per write).
* :func:`zip_error_stats` joins sales to the parcels' zip (a static table,
  one row per parcel), drops repeats, and keeps per zip and month the sale
  count, the count of present log errors and their sum; changed groups are
  appended to the statistics table's log after each micro-batch.

For large deployments set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
state lives off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.operators.relational import latest_per_key
from parcelkit.sources.keyed import KeyedLog
from parcelkit.sources.snapshot import publish_table, read_published
from parcelkit.sources.tables import SALE_SCHEMA, nan_to_null, read_properties

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("parcelid", T.LongType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("logerror", T.DoubleType()),
        T.StructField("transactiondate", T.StringType()),
    ]
)
ZIP_STATE_SCHEMA = T.StructType(
    [
        T.StructField("regionidzip", T.DoubleType()),
        T.StructField("month", T.StringType()),
        T.StructField("n_sales", T.LongType()),
        T.StructField("n_logerror", T.LongType()),
        T.StructField("sum_logerror", T.DoubleType()),
    ]
)


def sale_stream(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SALE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(feed_dir)


def _run(query_builder, available_now: bool = True):
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    q = writer.start()
    q.awaitTermination()
    return q


def latest_sales_log(spark: SparkSession, table_root: str) -> KeyedLog:
    return KeyedLog(spark, table_root, LATEST_SCHEMA, ["parcelid"], [F.col("transactiondate").desc(), F.col("sale_id").desc()])


def zip_stats_log(spark: SparkSession, table_root: str) -> KeyedLog:
    # A group's running counts only grow, so the larger count is the newer value.
    return KeyedLog(
        spark, table_root, ZIP_STATE_SCHEMA, ["regionidzip", "month"], [F.col("n_sales").desc(), F.col("n_logerror").desc()]
    )


# ---------------------------------------------------------------- dedup


def dedup_sales(spark: SparkSession, feed_dir: str, sink_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each distinct sale id once to the Parquet sink at ``sink_dir``; return the sink's rows."""
    stream = sale_stream(spark, feed_dir, files_per_batch).dropDuplicates(["id"])
    _run(stream.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.schema(SALE_SCHEMA).parquet(sink_dir)


# ---------------------------------------------------------------- latest sale per parcel


def latest_sales(
    spark: SparkSession, feed_dir: str, table_root: str, checkpoint: str, year: str = "2017", files_per_batch: int | None = None
) -> DataFrame:
    """Keep the latest ``year`` sale of every parcel current in the table at ``table_root``."""
    sales = sale_stream(spark, feed_dir, files_per_batch).where(F.col("transactiondate").startswith(year))
    best = sales.groupBy("parcelid").agg(
        F.max(F.struct("transactiondate", F.col("id").alias("sale_id"), "logerror")).alias("_best")
    )
    picked = best.select("parcelid", "_best.sale_id", "_best.logerror", "_best.transactiondate")

    def merge(batch: DataFrame, _batch_id: int) -> None:
        latest_sales_log(batch.sparkSession, table_root).append(batch)

    _run(picked.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("update"))
    return latest_sales_log(spark, table_root).current()


# ---------------------------------------------------------------- zip and month statistics


def parcel_zips(properties: DataFrame) -> DataFrame:
    """parcelid and regionidzip of each parcel's row with the largest id; parcels without a zip are left out."""
    newest = latest_per_key(properties.select("id", "parcelid", "regionidzip"), "parcelid", [F.col("id").desc()])
    return newest.where(F.col("regionidzip").isNotNull()).select("parcelid", "regionidzip")


def zip_error_stats(
    spark: SparkSession, source_dir: str, feed_dir: str, table_root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Per zip and sale month: distinct sales, present log errors and their mean, kept current."""
    # Written once: a plan would be computed again for every micro-batch.
    publish_table(parcel_zips(read_properties(spark, source_dir)), f"{table_root.rstrip('/')}-parcel-zips")
    zips = read_published(spark, f"{table_root.rstrip('/')}-parcel-zips")
    sales = nan_to_null(sale_stream(spark, feed_dir, files_per_batch)).dropDuplicates(["id"])
    joined = sales.join(zips, "parcelid", "inner").withColumn("month", F.substring("transactiondate", 1, 7))
    stats = joined.groupBy("regionidzip", "month").agg(
        F.count("*").alias("n_sales"),
        F.count("logerror").alias("n_logerror"),
        F.sum("logerror").alias("sum_logerror"),
    )

    def merge(batch: DataFrame, _batch_id: int) -> None:
        zip_stats_log(batch.sparkSession, table_root).append(batch)

    _run(stats.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("update"))
    kept = zip_stats_log(spark, table_root).current()
    return kept.select(
        "regionidzip", "month", "n_sales", "n_logerror",
        F.when(F.col("n_logerror") > 0, F.col("sum_logerror") / F.col("n_logerror")).alias("mean_logerror"),
    )
