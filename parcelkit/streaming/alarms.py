"""Alarms on the sale stream: the log error of a zip region drifts away from its own past.

The stream keeps the number of sales and the sum of their log errors for every zip and day.  After
each micro-batch, the days of the zips that got new sales are gone through again, so late sales add,
move or withdraw earlier alarms.  A zip has at most one row for each calendar day, however many
sales it gets.

A zip is watched once it has enough sales.  Each day then adds, to one sum for rises and one for
falls, how far its log errors lie beyond the mean so far and some slack.  A sum that grows too large
is an alarm, and the zip starts afresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.sources.keyed import KeyedLog
from parcelkit.sources.snapshot import publish_table, read_published
from parcelkit.sources.tables import nan_to_null, read_properties
from parcelkit.streaming.sales import _run, parcel_zips, sale_stream

# Sales before a zip is watched, the slack a sale may differ from the mean, and the sum that is an alarm.
WATCHED_SALES = 30
SLACK = 0.05
LIMIT = 0.5

ALARM = "struct<day:string,direction:string,n_sales:bigint,score:double>"
# Log errors are added up as decimals, so the order in which sales arrive cannot change a sum.
EXACT = "decimal(38,18)"
DAYS_SCHEMA = T.StructType([
    T.StructField("regionidzip", T.DoubleType()), T.StructField("day", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("total", T.DecimalType(38, 18)),
])
ALARMS_SCHEMA = T.StructType([
    T.StructField("regionidzip", T.DoubleType()), T.StructField("n_sales", T.LongType()),
    T.StructField("alarms", T.ArrayType(T.StructType([
        T.StructField("day", T.StringType()), T.StructField("direction", T.StringType()),
        T.StructField("n_sales", T.LongType()), T.StructField("score", T.DoubleType()),
    ]))),
])


def days_log(spark: SparkSession, root: str) -> KeyedLog:
    # A day's sales only grow, so the row with more sales is the newer one.
    return KeyedLog(spark, f"{root}/days", DAYS_SCHEMA, ["regionidzip", "day"], [F.col("n").desc()])


def alarms_log(spark: SparkSession, root: str) -> KeyedLog:
    return KeyedLog(spark, f"{root}/alarms", ALARMS_SCHEMA, ["regionidzip"], [F.col("n_sales").desc()])


def drift_alarms(days: Column) -> Column:
    """The alarms in an array of ``day``, ``n`` and ``total`` structs sorted by day."""
    none = F.array().cast(f"array<{ALARM}>")

    def state(n: Column, total: Column, up: Column, down: Column, alarms: Column) -> Column:
        return F.struct(n.alias("n"), total.alias("total"), up.alias("up"), down.alias("down"), alarms.alias("alarms"))

    def next_day(past: Column, day: Column) -> Column:
        n, total = day["n"], day["total"].cast("double")
        watched, mean = past["n"] >= WATCHED_SALES, F.try_divide(past["total"], past["n"])
        zero = F.lit(0.0)
        up = F.when(watched, F.greatest(zero, past["up"] + total - n * (mean + SLACK))).otherwise(zero)
        down = F.when(watched, F.greatest(zero, past["down"] + n * (mean - SLACK) - total)).otherwise(zero)
        rises = up > LIMIT
        alarm = F.struct(
            day["day"].alias("day"), F.when(rises, "up").otherwise("down").alias("direction"),
            (past["n"] + n).alias("n_sales"), F.when(rises, up).otherwise(down).alias("score"),
        ).cast(ALARM)
        return F.when(
            rises | (down > LIMIT), state(F.lit(0).cast("long"), zero, zero, zero, F.array_append(past["alarms"], alarm))
        ).otherwise(state(past["n"] + n, past["total"] + total, up, down, past["alarms"]))

    start = state(F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0), F.lit(0.0), none)
    return F.aggregate(days, start, next_day, lambda end: end["alarms"])


def alarms_of(days: DataFrame) -> DataFrame:
    """Per zip its number of sales and its alarms, from one row for each zip and day."""
    in_order = F.array_sort(F.collect_list(F.struct("day", "n", "total")))
    per_zip = days.groupBy("regionidzip").agg(F.sum("n").alias("n_sales"), in_order.alias("days"))
    return per_zip.select("regionidzip", "n_sales", drift_alarms(F.col("days")).alias("alarms"))


def zip_error_alarms(
    spark: SparkSession, source_dir: str, feed_dir: str, root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the alarms kept at ``root`` up to date with the sale feed and return them all.

    A sale counts once, in the zip of its parcel.  Sales without a log error don't count.
    """
    publish_table(parcel_zips(read_properties(spark, source_dir)), f"{root}/zips")
    zips = read_published(spark, f"{root}/zips")
    sales = nan_to_null(sale_stream(spark, feed_dir, files_per_batch)).where(F.col("logerror").isNotNull())
    days = sales.dropDuplicates(["id"]).join(zips, "parcelid").groupBy("regionidzip", F.col("transactiondate").alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.col("logerror").cast(EXACT)).cast(EXACT).alias("total")
    )

    def watch(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        log = days_log(batch.sparkSession, root)
        log.append(batch)
        touched = log.current().join(batch.select("regionidzip").distinct(), "regionidzip", "left_semi")
        alarms_log(batch.sparkSession, root).append(alarms_of(touched))
        batch.unpersist()

    _run(days.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint).outputMode("update"))
    alarms = alarms_log(spark, root).current().select("regionidzip", F.inline("alarms"))
    return alarms.select("regionidzip", "day", "direction", "n_sales", "score")
