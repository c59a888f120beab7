"""Acquire, trim and test on the order tables: does a nation's latest order value differ?

For every customer the latest order of one year is kept (ties to the lowest
order key), the prices are trimmed strictly between their 0.005 and 0.99
quantiles, and each nation's mean is t-tested against the overall mean.  It is
the parcel workflow's acquire -> trim -> test shape on a second data set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.outliers import TrimRule, quantile_trim
from parcelkit.operators.relational import latest_per_key
from parcelkit.operators.stats import group_ttest
from parcelkit.session import source_tag, work_dir
from parcelkit.sources.snapshot import publish_table, read_published
from parcelkit.sources.tables import table_path

ORDER_TRIM = [TrimRule("o_totalprice", 0.005, 0.99)]


def latest_orders_of_year(orders: DataFrame, customers: DataFrame, nations: DataFrame, year: int) -> DataFrame:
    """Each customer's latest order dated in ``year`` with its nation's name (null if none)."""
    # Timestamp literals follow the session's time zone, wherever the driver runs.
    start, end = (F.expr(f"TIMESTAMP '{y:04d}-01-01 00:00:00'") for y in (year, year + 1))
    in_year = orders.where(
        (F.col("o_orderdate") >= start) & (F.col("o_orderdate") < end) & F.col("o_totalprice").isNotNull()
    ).select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    latest = latest_per_key(in_year, "o_custkey", [F.col("o_orderdate").desc(), F.col("o_orderkey").asc()])
    with_cust = latest.join(customers.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey"), "o_custkey")
    return with_cust.join(
        nations.select(F.col("n_nationkey").alias("c_nationkey"), "n_name"), "c_nationkey", "left"
    )


def nation_order_ttest(latest: DataFrame) -> DataFrame:
    """Trim the latest orders by price and test each nation's mean against the overall mean."""
    return group_ttest(quantile_trim(latest, ORDER_TRIM), "n_name", "o_totalprice", ("n_name", "n", "mean_price", "t", "p_value"))


def latest_order_nation_ttest(spark: SparkSession, source_dir: str, year: int = 1997) -> DataFrame:
    """Per nation: t-test of customers' latest order value of ``year`` after trimming.

    The latest orders are published as a table, which the trim and the test both read.
    """
    def read(name: str) -> DataFrame:
        return spark.read.parquet(table_path(source_dir, name))

    root = work_dir(spark, "tables", source_tag(source_dir), f"latest_orders_{year}")
    publish_table(latest_orders_of_year(read("orders"), read("customer"), read("nation"), year), root)
    return nation_order_ttest(read_published(spark, root))
