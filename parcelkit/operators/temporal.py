"""Which version of a row was valid when.

Versions of a key are told apart by the time from which they hold and, within one time, by an
increasing id.  Everything is decided on one row for each key and time, so a key with very many
rows costs no more than its number of different times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_validity(rows: DataFrame, key: str, time: str, order: str) -> DataFrame:
    """Add ``next_time``, when each row was replaced, and ``is_last``, whether it never was.

    The rows of a key follow each other by ``time``, then ``order``.  A row replaced by another of the
    same time has that time as its ``next_time``.
    """
    times = rows.groupBy(key, time).agg(F.max(order).alias("_newest"))
    times = times.withColumn("_later", F.lead(time).over(Window.partitionBy(key).orderBy(time)))
    newest = F.col(order) == F.col("_newest")
    return rows.join(times, [key, time]).withColumns({
        "next_time": F.when(newest, F.col("_later")).otherwise(F.col(time)),
        "is_last": newest & F.col("_later").isNull(),
    }).drop("_newest", "_later")


def as_of(events: DataFrame, versions: DataFrame, key: str, time: str, order: str) -> DataFrame:
    """``events`` with ``order``: the version of their key that was valid at their ``time``, or null.

    That is the version with the newest time that isn't later, and of those the largest ``order``.
    Events and versions of a key are put on one time line, on which every event time takes over the
    last version before it.  So events are never paired with versions that are not theirs.
    """
    known = versions.select(key, time, order)
    asked = events.select(key, time).distinct().withColumn(order, F.lit(None).cast(known.schema[order].dataType))
    line = known.unionByName(asked).groupBy(key, time).agg(F.max(order).alias(order))
    so_far = Window.partitionBy(key).orderBy(time)
    return events.join(line.withColumn(order, F.last(order, ignorenulls=True).over(so_far)), [key, time], "left")
