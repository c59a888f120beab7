"""Parcel assessments over time: the history of every parcel, and each sale with the assessment of its day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.operators.temporal import as_of, with_validity
from parcelkit.plans.feeds import VALID_SALES_SQL, validate_sales
from parcelkit.sources.keyed import KeyedLog
from parcelkit.sources.snapshot import publish_table, read_published
from parcelkit.sources.tables import PROPERTY_SCHEMA, read_properties, read_sales

MERGE = T.StructField("merge", T.LongType())
ASSESSMENT = ["id", "parcelid", "assessmentyear"]
SPAN_SCHEMA = T.StructType([
    *[PROPERTY_SCHEMA[c] for c in ASSESSMENT],
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])


def usable_year() -> Column:
    """Whether ``assessmentyear`` is a whole year, so that the assessment has a first day."""
    year = F.col("assessmentyear")
    return F.coalesce(year.between(1, 9999) & (year == F.floor(year)), F.lit(False))


def first_day(year: Column) -> Column:
    return F.make_date(year.cast("int"), F.lit(1), F.lit(1))


# ---------------------------------------------------------------- history


def history_log(spark: SparkSession, root: str) -> KeyedLog:
    """When each assessment was valid, as of the last merge that changed it.

    A new assessment changes the time of others, so these rows are kept apart from the many columns of
    an assessment, which never change.
    """
    return KeyedLog(spark, f"{root}/history", T.StructType([*SPAN_SCHEMA.fields, MERGE]), ["id"], [F.col("merge").desc()])


def assessment_log(spark: SparkSession, root: str) -> KeyedLog:
    """The assessments in the history, each written when it first arrives."""
    return KeyedLog(spark, f"{root}/assessments", T.StructType([*PROPERTY_SCHEMA.fields, MERGE]), ["id"], [F.col("merge").desc()])


def quarantine_log(spark: SparkSession, root: str) -> KeyedLog:
    """Assessments without a usable year."""
    return KeyedLog(spark, f"{root}/quarantine", PROPERTY_SCHEMA, ["id"], [F.col("id").desc()])


def parcel_history(spark: SparkSession, root: str) -> DataFrame:
    """Every assessment with the days on which it was valid: from ``valid_from`` until before ``valid_to``."""
    spans = history_log(spark, root).current().select("id", "valid_from", "valid_to", "is_current")
    return assessment_log(spark, root).current().drop("merge").join(spans, "id")


def merge_assessments(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Merge a batch of assessments, late ones included, into the history kept at ``root``.

    A new assessment ends the one before it, and a late one splits the time of the assessment that it
    falls into.  New assessments are written once.  Then the stored times of their parcels are read, and
    only those that are new or have changed are written.  Batches can come in any order and more than once.
    """
    quarantine_log(spark, root).append(batch.where(~usable_year()))
    history, assessments = history_log(spark, root), assessment_log(spark, root)
    typed = batch.select(*[F.col(f.name).cast(f.dataType) for f in PROPERTY_SCHEMA])
    unknown = typed.where(usable_year()).join(history.current().select("id"), "id", "left_anti").dropDuplicates(["id"])
    seq = assessments.next_seq()
    fresh = assessments.append(unknown.withColumn("merge", F.lit(seq).cast("long")), seq).select(*ASSESSMENT)
    # Written once, as the steps below read it several times.
    publish_table(history.current().join(fresh.select("parcelid").distinct(), "parcelid", "left_semi"), f"{root}/touched")
    stored = read_published(spark, f"{root}/touched", history.schema)
    dated = with_validity(stored.select(*ASSESSMENT).unionByName(fresh), "parcelid", "assessmentyear", "id").select(
        *ASSESSMENT, first_day(F.col("assessmentyear")).alias("valid_from"),
        first_day(F.col("next_time")).alias("valid_to"), F.col("is_last").alias("is_current"),
    )
    before = stored.select("id", F.struct("valid_to", "is_current").alias("_before"))
    changed = dated.join(before, "id", "left").where(~F.col("_before").eqNullSafe(F.struct("valid_to", "is_current")))
    seq = history.next_seq()
    history.append(changed.withColumn("merge", F.lit(seq).cast("long")), seq)


# Every assessment with the days on which it was valid, in plain SQL (DuckDB dialect).
PARCEL_HISTORY_SQL = (
    "WITH a AS (SELECT *, make_date(CAST(assessmentyear AS INT), 1, 1) AS valid_from FROM properties_2017 "
    "WHERE assessmentyear BETWEEN 1 AND 9999 AND assessmentyear = floor(assessmentyear)) "
    "SELECT *, lead(valid_from) OVER w AS valid_to, lead(id) OVER w IS NULL AS is_current FROM a "
    "WINDOW w AS (PARTITION BY parcelid ORDER BY assessmentyear, id)"
)


# ---------------------------------------------------------------- sales with their assessment


def sales_as_of(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Each sale beside the assessment of its parcel that was valid on its day; nulls if there was none.

    Assessments change on 1 January only, so the year of the sale decides.
    """
    year = F.col("assessmentyear").cast("int").alias("_year")
    versions = properties.where(usable_year()).select("parcelid", year, "id")
    events = sales.select(
        F.col("id").alias("sale_id"), "parcelid", "logerror", "transactiondate",
        F.substring("transactiondate", 1, 4).cast("int").alias("_year"),
    )
    found = as_of(events, versions, "parcelid", "_year", "id").drop("_year")
    joined = found.join(properties.drop("parcelid"), "id", "left")
    return joined.select("sale_id", "parcelid", "logerror", "transactiondate", *[c for c in properties.columns if c != "parcelid"])


def sales_with_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid sale with the assessment known on its day, so that no later revision leaks into an analysis."""
    return sales_as_of(validate_sales(read_sales(spark, source_dir))[0], read_properties(spark, source_dir))


_DOUBLES = [f.name for f in PROPERTY_SCHEMA if isinstance(f.dataType, T.DoubleType)]
# Every valid sale with the assessment valid on its day, in plain SQL (DuckDB dialect).
SALES_WITH_ASSESSMENT_SQL = (
    f"WITH s AS ({VALID_SALES_SQL}), a AS (SELECT * REPLACE ("
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES)
    + ") FROM properties_2017 WHERE assessmentyear BETWEEN 1 AND 9999 AND assessmentyear = floor(assessmentyear) "
    "QUALIFY row_number() OVER (PARTITION BY parcelid, assessmentyear ORDER BY id DESC) = 1) "
    "SELECT s.id AS sale_id, s.parcelid, CASE WHEN isnan(logerror) THEN NULL ELSE logerror END AS logerror, transactiondate, "
    "a.* EXCLUDE (parcelid) FROM s ASOF LEFT JOIN a ON s.parcelid = a.parcelid "
    "AND CAST(substr(transactiondate, 1, 4) AS DOUBLE) >= a.assessmentyear"
)
