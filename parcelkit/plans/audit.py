"""Raw parcel rows that break a rule of the cleaning, and homes for which the value estimate fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.relational import lookup_enrich
from parcelkit.plans import recipe
from parcelkit.sources.tables import LOOKUPS, read_lookups, read_properties

SEGMENT_ATTRIBUTES = ["county", "propertylandusedesc", "airconditioningdesc", "heatingorsystemdesc", "bedroomcnt", "decade"]


def broken_rules(properties: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """``id, parcelid, rule``: one row for each rule that a parcel row breaks.

    A lookup key breaks the rule named like it when its table lacks the code.  ``county``, ``zip`` and
    ``location`` are missing or unknown, ``rooms`` are fewer than beds and baths, and ``value`` is not
    the sum of structure and land.
    """
    described = lookup_enrich(properties, {name: (lookups[name], code, desc) for name, (code, desc) in LOOKUPS.items()})
    parts = F.col("structuretaxvaluedollarcnt") + F.col("landtaxvaluedollarcnt")
    rules = {code: F.col(code).isNotNull() & F.col(desc).isNull() for code, desc in LOOKUPS.values()} | {
        "county": F.col("fips").isNull() | ~F.col("fips").isin(list(recipe.COUNTY_NAMES)),
        "zip": F.col("regionidzip").isNull() | (F.col("regionidzip") >= recipe.ZIP_LIMIT),
        "location": F.col("latitude").isNull() | F.col("longitude").isNull(),
        "rooms": (F.col("roomcnt") > 0) & (F.col("roomcnt") < F.col("bathroomcnt") + F.col("bedroomcnt")),
        "value": F.abs(parts - F.col("taxvaluedollarcnt")) > 1,
    }
    broken = F.array_compact(F.array(*[F.when(rule, name) for name, rule in rules.items()]))
    return described.select("id", "parcelid", F.explode(broken).alias("rule"))


def parcel_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return broken_rules(read_properties(spark, source_dir), read_lookups(spark, source_dir))


def segment_errors(homes: DataFrame) -> DataFrame:
    """Log error of every combination of home attributes, from all homes together to full profiles.

    An attribute outside the combination is null.  Homes are first added up for each full profile, and
    only those sums are combined further.
    """
    error = F.col("logerror")
    profiles = homes.withColumn("decade", (F.floor(F.col("yearbuilt") / 10) * 10).cast("long")).groupBy(*SEGMENT_ATTRIBUTES).agg(
        F.count("*").alias("homes"), F.sum(error).alias("total"), F.sum(F.abs(error)).alias("size")
    )
    return profiles.cube(*SEGMENT_ATTRIBUTES).agg(
        F.sum("homes").alias("n"), (F.sum("total") / F.sum("homes")).alias("mean_logerror"),
        (F.sum("size") / F.sum("homes")).alias("mean_abs_logerror"),
    )


def error_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_errors(recipe.clean_parcels(spark, source_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


def _audit_sql() -> str:
    """Each rule as a query of its own over the parcel rows, with NaN as null."""
    numbers = [
        "roomcnt", "bathroomcnt", "bedroomcnt", "regionidzip", "latitude", "longitude",
        "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt", "taxvaluedollarcnt",
    ]
    clean = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in numbers)
    rules = {code: f"{code} IS NOT NULL AND {code} NOT IN (SELECT {code} FROM {name})" for name, (code, _) in LOOKUPS.items()} | {
        "county": "fips IS NULL OR fips NOT IN (6037, 6059, 6111)",
        "zip": "regionidzip IS NULL OR regionidzip >= 100000",
        "location": "latitude IS NULL OR longitude IS NULL",
        "rooms": "roomcnt > 0 AND roomcnt < bathroomcnt + bedroomcnt",
        "value": "abs(structuretaxvaluedollarcnt + landtaxvaluedollarcnt - taxvaluedollarcnt) > 1",
    }
    each = " UNION ALL ".join(f"SELECT id, parcelid, '{name}' AS rule FROM p WHERE {rule}" for name, rule in rules.items())
    return f"WITH p AS (SELECT * REPLACE ({clean}) FROM properties_2017) {each}"


PARCEL_AUDIT_SQL = _audit_sql()
ERROR_SEGMENTS_SQL = (
    f"WITH h AS (SELECT *, CAST(floor(yearbuilt / 10) * 10 AS BIGINT) AS decade FROM ({recipe.CLEAN_SQL})) "
    f"SELECT {', '.join(SEGMENT_ATTRIBUTES)}, count(*) AS n, avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror "
    f"FROM h GROUP BY CUBE ({', '.join(SEGMENT_ATTRIBUTES)})"
)
