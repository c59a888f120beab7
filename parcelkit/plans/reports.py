"""Market and data-quality reports over the parcel and sale tables.

* :func:`county_month_value_index`: the exact median assessed value of sold
  clean parcels per county and sale month, a simple price index.
* :func:`zip_error_drift`: per zip, the mean log error of 2017 sales in its
  first and last quarter with sales, and the change between them, to spot
  where the value estimate drifts.
* :func:`zip_value_quantile_bands`: per zip, the exact 10th, 50th and 90th
  percentile of assessed value and the share of parcels sold in the year.
* :func:`duplicate_parcel_report`: parcels loaded more than once, with the
  columns whose values differ between their rows.

All of them are grouped aggregates (map-side combined) or exact grouped
quantiles from the distributed rank table; no group is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.missing import present
from parcelkit.operators.ranks import quantiles_from_ranks, rank_table
from parcelkit.operators.relational import latest_per_key
from parcelkit.plans import recipe
from parcelkit.sources.tables import PROPERTY_SCHEMA, read_properties, read_sales, table_path

SALE_YEAR = "2017"


def county_month_value_index(clean: DataFrame) -> DataFrame:
    """Per county and sale month ('YYYY-MM'): sold parcels and their exact median assessed value."""
    rows = clean.where(F.col("county").isNotNull() & F.col("taxvaluedollarcnt").isNotNull()).select(
        "county", F.substring("transactiondate", 1, 7).alias("month"), F.col("taxvaluedollarcnt").alias("value")
    )
    ranks = rank_table(rows, group=("county", "month"))
    medians = quantiles_from_ranks(ranks, [0.5], group=("county", "month")).select("county", "month", F.col("value").alias("median_value"))
    counts = rows.groupBy("county", "month").agg(F.count("*").alias("n"))
    return counts.join(medians, ["county", "month"]).select("county", "month", "n", "median_value")


def zip_value_quantile_bands(properties: DataFrame, sales: DataFrame, year: str = SALE_YEAR) -> DataFrame:
    """Per zip: parcels, those with a value, exact value percentiles and the share sold in ``year``.

    A parcel counts by its row of the latest assessment year, then the largest
    id.  Parcels without a zip form a group of their own.
    """
    newest = latest_per_key(
        properties.select("id", "parcelid", "regionidzip", "assessmentyear", "taxvaluedollarcnt"),
        "parcelid", [F.col("assessmentyear").desc_nulls_last(), F.col("id").desc()],
    )
    sold = sales.where(F.col("transactiondate").startswith(year)).select("parcelid", F.lit(1).alias("sold")).distinct()
    rows = newest.join(sold, "parcelid", "left").withColumn("zip", F.coalesce("regionidzip", F.lit(-1.0)))
    value = F.col("taxvaluedollarcnt")
    counts = rows.groupBy("zip").agg(
        F.max("regionidzip").alias("regionidzip"), F.count("*").alias("n_parcels"), F.count(value).alias("n_valued"),
        (F.count("sold") / F.count("*")).alias("sold_share"),
    )
    ranks = rank_table(rows.where(value.isNotNull()).select("zip", value.alias("value")), group=("zip",))
    bands = quantiles_from_ranks(ranks, [0.1, 0.5, 0.9], group=("zip",)).groupBy("zip").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))]
    )
    return counts.join(bands, "zip", "left").select(
        "regionidzip", "n_parcels", "n_valued", "p10", "p50", "p90", "sold_share"
    )


def zip_value_quantile_bands_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_value_quantile_bands(read_properties(spark, source_dir), read_sales(spark, source_dir))


def zip_error_drift(properties: DataFrame, sales: DataFrame, year: str = SALE_YEAR) -> DataFrame:
    """Per zip: sales of ``year``, the first and last quarter with sales, their mean log errors and the change.

    A sale takes the zip of its parcel's row with the largest id; repeated
    deliveries count once; sales without a parcel, zip or log error are left out.
    """
    zips = latest_per_key(properties.select("id", "parcelid", "regionidzip"), "parcelid", [F.col("id").desc()]).where(
        F.col("regionidzip").isNotNull()
    )
    year_sales = (
        sales.where(F.col("transactiondate").startswith(year) & F.col("logerror").isNotNull())
        .dropDuplicates(["id"])
        .select("parcelid", "logerror", F.quarter(F.to_date("transactiondate")).alias("quarter"))
    )
    per_q = (
        year_sales.join(zips.select("parcelid", "regionidzip"), "parcelid")
        .groupBy("regionidzip", "quarter")
        .agg(F.count("*").alias("n"), F.avg("logerror").alias("mean_logerror"))
    )
    per_zip = per_q.groupBy("regionidzip").agg(
        F.sum("n").alias("n_sales"),
        F.min(F.struct("quarter", "mean_logerror")).alias("_first"),
        F.max(F.struct("quarter", "mean_logerror")).alias("_last"),
    )
    return per_zip.select(
        "regionidzip",
        "n_sales",
        F.col("_first.quarter").alias("first_quarter"),
        F.col("_last.quarter").alias("last_quarter"),
        F.col("_first.mean_logerror").alias("first_mean"),
        F.col("_last.mean_logerror").alias("last_mean"),
        (F.col("_last.mean_logerror") - F.col("_first.mean_logerror")).alias("drift"),
    )


def duplicate_parcel_report(properties: DataFrame) -> DataFrame:
    """Parcels with more than one row: row count, smallest and largest row id, and the columns that differ.

    A column differs when its present values are not all equal, or when some
    rows have it and others do not (NaN counts as missing).
    """
    cols = [c for c in properties.columns if c not in ("id", "parcelid")]
    aggs = [F.count("*").alias("n_rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id")]
    for i, c in enumerate(cols):
        v = F.when(present(properties, c), F.col(c))
        aggs += [F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}"), F.count(v).alias(f"_n{i}")]
    grouped = properties.groupBy("parcelid").agg(*aggs).where(F.col("n_rows") > 1)
    flags = [
        F.when(
            (F.col(f"_lo{i}") != F.col(f"_hi{i}")) | ((F.col(f"_n{i}") > 0) & (F.col(f"_n{i}") < F.col("n_rows"))),
            F.lit(c),
        )
        for i, c in enumerate(cols)
    ]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return grouped.select("parcelid", "n_rows", "first_id", "last_id", differing.alias("differing_columns"))


def county_month_value_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return county_month_value_index(recipe.clean_parcels(spark, source_dir))


def zip_error_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_error_drift(read_properties(spark, source_dir), read_sales(spark, source_dir))


def duplicate_parcel_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = spark.read.schema(PROPERTY_SCHEMA).parquet(table_path(source_dir, "properties_2017"))
    return duplicate_parcel_report(raw)


def _index_sql() -> str:
    return (
        f"WITH clean AS ({recipe.CLEAN_SQL}) SELECT county, substr(transactiondate, 1, 7) AS month, count(*) AS n, "
        "quantile_cont(taxvaluedollarcnt, 0.5) AS median_value FROM clean "
        "WHERE county IS NOT NULL AND taxvaluedollarcnt IS NOT NULL GROUP BY ALL"
    )


# Exact median assessed value of sold clean parcels per county and month.
COUNTY_MONTH_VALUE_INDEX_SQL = _index_sql()

# Mean 2017 log error per zip in its first and last quarter with sales.
ZIP_ERROR_DRIFT_SQL = (
    "WITH z AS (SELECT parcelid, zip FROM (SELECT parcelid, CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END AS zip, "
    "row_number() OVER (PARTITION BY parcelid ORDER BY id DESC) AS rn FROM properties_2017) WHERE rn = 1 AND zip IS NOT NULL), "
    "s AS (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017 "
    f"WHERE transactiondate LIKE '{SALE_YEAR}%' AND logerror IS NOT NULL AND NOT isnan(logerror)), "
    "q AS (SELECT zip AS regionidzip, quarter(CAST(transactiondate AS DATE)) AS quarter, count(*) AS n, avg(logerror) AS m "
    "FROM s JOIN z USING (parcelid) GROUP BY ALL), "
    "b AS (SELECT regionidzip, sum(n) AS n_sales, min(quarter) AS first_quarter, max(quarter) AS last_quarter FROM q GROUP BY ALL) "
    "SELECT b.regionidzip, n_sales, first_quarter, last_quarter, f.m AS first_mean, l.m AS last_mean, l.m - f.m AS drift "
    "FROM b JOIN q f ON f.regionidzip = b.regionidzip AND f.quarter = b.first_quarter "
    "JOIN q l ON l.regionidzip = b.regionidzip AND l.quarter = b.last_quarter"
)

ZIP_VALUE_QUANTILE_BANDS_SQL = (
    "WITH p AS (SELECT *, CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS v, "
    "CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END AS zip FROM properties_2017 "
    "QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY assessmentyear DESC NULLS LAST, id DESC) = 1), "
    "s AS (SELECT DISTINCT parcelid AS sold FROM predictions_2017 WHERE transactiondate LIKE '2017%') "
    "SELECT zip AS regionidzip, count(*) AS n_parcels, count(v) AS n_valued, quantile_cont(v, 0.1) AS p10, "
    "quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.9) AS p90, count(sold) / count(*) AS sold_share "
    "FROM p LEFT JOIN s ON p.parcelid = s.sold GROUP BY zip"
)
