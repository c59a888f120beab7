"""The property recipe: acquire parcels with their latest 2017 sale, then clean them.

All constants of the recipe (land-use codes, dropped columns, fill values,
county names, thresholds) live here; the operators they drive are generic.

Acquire: one map-side combined aggregate picks each parcel's latest 2017 sale
(later date, then larger sale id; repeated deliveries collapse), a join on
parcelid attaches it to the parcel rows, a top-1 window on the already
parcelid-partitioned join output keeps the parcel row with the larger id, and
seven left joins add the lookup descriptions.  Both sides of the parcel join
hold at most a few rows per parcelid, so no key can be hot.
"""

from __future__ import annotations

import hashlib
import inspect
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.functions.census import tract_of
from parcelkit.functions.codes import map_codes
from parcelkit.operators import missing, relational
from parcelkit.operators.missing import (
    drop_incomplete_rows,
    drop_sparse_columns,
    drop_sparse_rows,
    fill_constants,
    fill_from,
    non_null_counts,
    half_even,
)
from parcelkit.operators.relational import latest_per_key, latest_struct_per_key, lookup_enrich
from parcelkit.session import source_tag, work_dir
from parcelkit.sources.snapshot import cached_table, files_state, publish_table, read_published
from parcelkit.sources.tables import (
    LOOKUPS,
    PROPERTY_COLUMNS,
    read_lookups,
    read_properties,
    read_sales,
    struct_of,
)

SALE_YEAR = "2017"

# Columns of the acquired table, in order: parcel columns, descriptions, sale columns.
ACQUIRED_COLUMNS: list[tuple[str, str]] = (
    PROPERTY_COLUMNS
    + [(desc, "string") for _, desc in LOOKUPS.values()]
    + [("sale_id", "bigint"), ("logerror", "double"), ("transactiondate", "string")]
)
ACQUIRED_SCHEMA = struct_of(ACQUIRED_COLUMNS)

# Land-use codes of single homes kept by cleaning.
SINGLE_UNIT_LAND_USE = [31, 260, 261, 263, 264, 265, 266, 267, 275]

# Columns the module recipe removes before judging sparsity.
PREPARE_DROP = [
    "id", "sale_id", "fullbathcnt", "regionidcity", "regionidcounty", "finishedsquarefeet12",
    "lotsizesquarefeet", "censustractandblock", "regionidneighborhood", "propertyzoningdesc",
    "assessmentyear", "propertycountylandusecode", "buildingqualitytypeid", "calculatedbathnbr",
    "unitcnt", "garagetotalsqft",
]
# The notebook recipe keeps fullbathcnt.
PREPARE_BASIC_DROP = [c for c in PREPARE_DROP if c != "fullbathcnt"]

COLUMN_KEEP_SHARE = 0.3
ROW_KEEP_SHARE = 0.75

# Fill values for missing garage, air conditioning and heating data.
FILL_VALUES = {
    "garagecarcnt": 0.0,
    "airconditioningtypeid": 5,
    "airconditioningdesc": "None",
    "heatingorsystemtypeid": 24,
    "heatingorsystemdesc": "Yes",
}

# County names of the FIPS codes; other codes become null.
COUNTY_NAMES = {6037: "LA", 6059: "Orange", 6111: "Ventura"}

AS_OF_YEAR = 2017
OLD_HOME_AGE = 29
ZIP_LIMIT = 100000

CLEAN_COLUMNS: list[tuple[str, str]] = [
    ("parcelid", "bigint"), ("yearbuilt", "double"), ("age", "double"), ("old_home", "boolean"),
    ("bathroomcnt", "double"), ("bedroomcnt", "double"), ("roomcnt", "double"),
    ("garagecarcnt", "double"), ("has_garage", "boolean"), ("calculatedfinishedsquarefeet", "double"),
    ("latitude", "double"), ("longitude", "double"), ("county", "string"), ("regionidzip", "bigint"),
    ("rtb_tract", "double"), ("propertylandusedesc", "string"), ("airconditioningdesc", "string"),
    ("heatingorsystemdesc", "string"), ("taxvaluedollarcnt", "double"),
    ("structuretaxvaluedollarcnt", "double"), ("landtaxvaluedollarcnt", "double"),
    ("taxamount", "double"), ("logerror", "double"), ("trx_month", "bigint"), ("trx_date", "string"),
    ("transactiondate", "string"),
]
CLEAN_SCHEMA = struct_of(CLEAN_COLUMNS)

BASIC_COLUMNS = [
    "parcelid", "yearbuilt", "bathroomcnt", "fullbathcnt", "bedroomcnt", "roomcnt", "garagecarcnt",
    "calculatedfinishedsquarefeet", "latitude", "longitude", "fips", "regionidzip",
    "rawcensustractandblock", "propertylandusetypeid", "propertylandusedesc", "airconditioningtypeid",
    "airconditioningdesc", "heatingorsystemtypeid", "heatingorsystemdesc", "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt", "taxamount", "logerror", "transactiondate",
]


def acquire(properties: DataFrame, sales: DataFrame, lookups: dict[str, DataFrame], year: str = SALE_YEAR) -> DataFrame:
    """Parcels joined to their lookups and their latest sale of ``year``; latitude required."""
    year_sales = sales.where(F.col("transactiondate").startswith(year)).select(
        "parcelid", F.col("id").alias("sale_id"), "logerror", "transactiondate"
    )
    latest_sale = latest_struct_per_key(year_sales, "parcelid", ["transactiondate", "sale_id"], ["logerror"])
    joined = properties.join(latest_sale, on="parcelid", how="inner")
    one_row = latest_per_key(joined, "parcelid", ["id"])
    enriched = lookup_enrich(one_row, {name: (lookups[name], code, desc) for name, (code, desc) in LOOKUPS.items()})
    return enriched.where(F.col("latitude").isNotNull()).select(*[c for c, _ in ACQUIRED_COLUMNS])


def acquire_from(spark: SparkSession, source_dir: str, year: str = SALE_YEAR) -> DataFrame:
    return acquire(read_properties(spark, source_dir), read_sales(spark, source_dir), read_lookups(spark, source_dir), year)


def single_unit_homes(df: DataFrame) -> DataFrame:
    """Unit count null or 1, and a single-home land use."""
    unit_ok = F.col("unitcnt").isNull() | (F.col("unitcnt") == 1)
    return df.where(unit_ok & F.col("propertylandusetypeid").isin(SINGLE_UNIT_LAND_USE))


def county_name(fips: F.Column) -> F.Column:
    """County name of a FIPS code, null for other codes."""
    return map_codes(fips, COUNTY_NAMES)


def _fill_common(df: DataFrame) -> DataFrame:
    filled = fill_constants(df, FILL_VALUES)
    return fill_from(filled, "structuretaxvaluedollarcnt", F.col("taxvaluedollarcnt") - F.col("landtaxvaluedollarcnt"))


def prepare(acquired: DataFrame) -> DataFrame:
    """Clean acquired rows into the 25-column modelling table keyed by parcelid.

    Order matters: sparsity is judged after the single-home filter and before
    the fills, and the final null drop sees every surviving column.
    """
    narrowed = single_unit_homes(acquired).drop(*PREPARE_DROP)
    step3 = drop_sparse_rows(
        drop_sparse_columns(narrowed, COLUMN_KEEP_SHARE, keep=["parcelid"]), ROW_KEEP_SHARE, exclude=["parcelid"]
    )
    filled = _fill_common(step3)
    decoded = filled.withColumn("county", county_name(F.col("fips"))).drop("fips").withColumn(
        "rtb_tract", tract_of(F.col("rawcensustractandblock")).cast("double")
    )
    zip_ok = decoded.where(F.col("regionidzip").isNotNull() & (F.col("regionidzip") < ZIP_LIMIT))
    complete = drop_incomplete_rows(zip_ok)
    rooms = F.col("roomcnt")
    baths, beds = F.col("bathroomcnt"), F.col("bedroomcnt")
    repaired = complete.withColumn(
        "roomcnt", F.when(rooms < baths + beds, beds + F.bround(baths, 0)).otherwise(rooms)
    ).where(F.col("roomcnt") > 0)
    trx_date = F.substring("transactiondate", 6, 5)
    featured = repaired.withColumns(
        {
            "trx_date": trx_date,
            "trx_month": F.substring(trx_date, 1, 2).cast("bigint"),
            "age": F.lit(float(AS_OF_YEAR)) - F.col("yearbuilt"),
        }
    ).withColumns(
        {
            "old_home": F.col("age") > OLD_HOME_AGE,
            "has_garage": F.col("garagecarcnt") > 0,
            "regionidzip": F.col("regionidzip").cast("bigint"),
        }
    )
    return featured.select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_COLUMNS])


def prepare_basic(acquired: DataFrame) -> DataFrame:
    """The second recipe: same filters, sparsity and fills; keeps ids, codes and full baths."""
    narrowed = single_unit_homes(acquired).drop(*PREPARE_BASIC_DROP)
    step3 = drop_sparse_rows(drop_sparse_columns(narrowed, COLUMN_KEEP_SHARE), ROW_KEEP_SHARE)
    with_baths = fill_from(step3, "fullbathcnt", F.bround(F.col("bathroomcnt"), 0) - 1)
    complete = drop_incomplete_rows(_fill_common(with_baths))
    return complete.select(*BASIC_COLUMNS)


def sparse_column_report(acquired: DataFrame) -> DataFrame:
    """Per column after the single-home filter and the column drops: present values against the 30% threshold."""
    narrowed = single_unit_homes(acquired).drop(*PREPARE_DROP)
    cols = narrowed.columns
    counts = non_null_counts(narrowed, cols)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("non_null")) for c in cols])
    share = F.lit(str(COLUMN_KEEP_SHARE)).cast("decimal(10,4)")
    threshold = F.bround(F.col("_rows").cast("decimal(38,0)") * share, 0).cast("long")
    long_df = counts.select(threshold.alias("threshold"), F.explode(rows).alias("_c"))
    return long_df.select(
        "_c.column", "_c.non_null", "threshold", (F.col("_c.non_null") >= F.col("threshold")).alias("kept")
    )


# Jobs over a source folder.


def acquire_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The acquired parcel-sale table, one row per parcel, written as a table and read back."""
    root = work_dir(spark, "tables", source_tag(source_dir), "acquired_parcels")
    publish_table(acquire_from(spark, source_dir), root)
    return read_published(spark, root, ACQUIRED_SCHEMA)


def snapshot_path(spark: SparkSession, source_dir: str) -> str:
    return work_dir(spark, "snapshots", source_tag(source_dir), "acquired")


def cached_acquire_at(spark: SparkSession, source_dir: str, snapshot: str) -> DataFrame:
    """The acquired table from a complete snapshot at ``snapshot``, built and written when missing."""
    return cached_table(spark, snapshot, lambda: acquire_from(spark, source_dir), ACQUIRED_SCHEMA)


def cached_acquire(spark: SparkSession, source_dir: str) -> DataFrame:
    """The acquired table through the snapshot kept for this source folder."""
    return cached_acquire_at(spark, source_dir, snapshot_path(spark, source_dir))


def steps_state(steps: Sequence[ModuleType]) -> str:
    """A short name for the code and constants of ``steps`` that changes with either."""
    def constants(module: ModuleType) -> dict:
        return {k: v for k, v in vars(module).items() if k.isupper() and not isinstance(v, ModuleType)}

    text = [inspect.getsource(m) + repr(constants(m)) for m in steps]
    return hashlib.sha1("".join(text).encode()).hexdigest()[:10]


def built_once(
    spark: SparkSession, source_dir: str, name: str, build: Callable[[], DataFrame], schema: T.StructType | None = None,
    steps: Sequence[ModuleType] = (),
) -> DataFrame:
    """A table that many jobs read, built by the first of them and kept in the shared folder.

    It is kept under the state of the source files and of the recipe (this module and further
    ``steps``), so changed sources, constants or steps give a new table.
    """
    sources = ["properties_2017", "predictions_2017", *LOOKUPS]
    state = files_state(spark, [f"{str(source_dir).rstrip('/')}/{source}.parquet" for source in sources])
    made_by = steps_state([sys.modules[__name__], missing, relational, *steps])
    root = work_dir(spark, "tables", f"{source_tag(source_dir)}-{state}", f"{name}-{made_by}")
    return cached_table(spark, root, build, schema)


def acquired_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The acquired table, built once for each state of the sources."""
    return built_once(spark, source_dir, "acquired", lambda: acquire_from(spark, source_dir), ACQUIRED_SCHEMA)


def clean_parcels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean parcel table, built once for each state of the sources."""
    return built_once(spark, source_dir, "clean", lambda: prepare(acquired_parcels(spark, source_dir)), CLEAN_SCHEMA)


def prepare_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare(acquired_parcels(spark, source_dir))


def prepare_properties_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare_basic(acquired_parcels(spark, source_dir))


def clean_table_root(spark: SparkSession, source_dir: str) -> str:
    return work_dir(spark, "tables", source_tag(source_dir), "clean_parcels")


def wrangle_to(spark: SparkSession, source_dir: str, snapshot: str, table_root: str) -> DataFrame:
    """Acquire through the snapshot, clean, publish the clean table as a whole and read it back."""
    clean = prepare(cached_acquire_at(spark, source_dir, snapshot))
    publish_table(clean, table_root)
    return read_published(spark, table_root, CLEAN_SCHEMA)


def wrangle_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The end-to-end cleaning job for a source folder, with its snapshot and published table."""
    return wrangle_to(spark, source_dir, snapshot_path(spark, source_dir), clean_table_root(spark, source_dir))


def handle_missing_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse columns (under 50% present) and then sparse rows (under 75%) removed from the acquired table."""
    from parcelkit.operators.missing import data_prep

    return data_prep(acquired_parcels(spark, source_dir), (), 0.5, 0.75, keep=["parcelid"])


def sparse_column_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sparse_column_report(acquired_parcels(spark, source_dir))


def _nan_free(alias: str, name: str, typ: str) -> str:
    return f"CASE WHEN isnan({alias}.{name}) THEN NULL ELSE {alias}.{name} END AS {name}" if typ == "double" else f"{alias}.{name}"


# The acquired table in plain SQL (DuckDB dialect), over the source tables as views.
ACQUIRED_SQL = (
    "WITH s AS (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017 "
    "WHERE transactiondate LIKE '2017%'), "
    "ls AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC, id DESC) AS rn "
    "FROM s) WHERE rn = 1), "
    "pp AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY p.parcelid ORDER BY p.id DESC) AS rn2 "
    "FROM properties_2017 p JOIN ls USING (parcelid)) WHERE rn2 = 1) "
    "SELECT "
    + ", ".join(_nan_free("pp", c, t) for c, t in PROPERTY_COLUMNS)
    + ", "
    + ", ".join(f"{name}.{desc}" for name, (_, desc) in LOOKUPS.items())
    + ", ls.id AS sale_id, CASE WHEN isnan(ls.logerror) THEN NULL ELSE ls.logerror END AS logerror, ls.transactiondate "
    "FROM pp JOIN ls USING (parcelid) "
    + " ".join(f"LEFT JOIN {name} ON pp.{code} = {name}.{code}" for name, (code, _) in LOOKUPS.items())
    + " WHERE pp.latitude IS NOT NULL AND NOT isnan(pp.latitude)"
)


def jdbc_acquire(
    spark: SparkSession,
    url: str,
    user: str,
    password: str,
    year: str = SALE_YEAR,
    partitions: int = 8,
    driver: str | None = None,
) -> DataFrame:
    """The acquired table read straight from a relational database holding the nine tables.

    Address and credentials are arguments, never stored with the job.  The
    parcel and sale tables are read in ``partitions`` parallel ranges of
    parcelid (together covering every row once); the lookups in one read
    each.  The year filter is a DataFrame predicate that Spark pushes into the
    database query as a compiled, escaped comparison; no value is pasted into
    query text.
    """
    from parcelkit.sources.tables import SALE_SCHEMA, PROPERTY_SCHEMA, lookup_schema, nan_to_null
    from parcelkit.sources.text import bounds_of, cast_to, read_jdbc_table

    props = {"user": user, "password": password}
    if driver:
        props["driver"] = driver

    def ranged(table: str, schema) -> DataFrame:
        whole = read_jdbc_table(spark, url, table, props)
        b = bounds_of(whole, "parcelid")
        df = read_jdbc_table(spark, url, table, props, "parcelid", b, partitions) if b else whole
        return nan_to_null(cast_to(df, schema))

    properties = ranged("properties_2017", PROPERTY_SCHEMA)
    sales = ranged("predictions_2017", SALE_SCHEMA)
    lookups = {name: cast_to(read_jdbc_table(spark, url, name, props), lookup_schema(name)) for name in LOOKUPS}
    return acquire(properties, sales, lookups, year)


def _clean_sql() -> str:
    """The clean table in plain SQL (DuckDB dialect), over the source tables as views.

    Which columns survive the sparsity rule depends on the data, so the SQL
    computes a kept flag per judged column from counts and applies the row
    rule and the final completeness rule only to kept columns.
    """
    acquired = [c for c, _ in ACQUIRED_COLUMNS]
    judged = [c for c in acquired if c not in PREPARE_DROP and c != "parcelid"]
    land_use = ", ".join(str(v) for v in SINGLE_UNIT_LAND_USE)
    counts = ", ".join(f"count({c}) AS n_{c}" for c in judged)
    kept = ", ".join(f"(n_{c} >= round_even(0.3 * n, 0)) AS k_{c}" for c in judged)
    n_kept = " + ".join(f"k_{c}::INT" for c in judged)
    present = " + ".join(f"(k_{c} AND {c} IS NOT NULL)::INT" for c in judged)
    fills = {
        "garagecarcnt": "coalesce(garagecarcnt, 0)",
        "airconditioningtypeid": "coalesce(airconditioningtypeid, 5)",
        "airconditioningdesc": "coalesce(airconditioningdesc, 'None')",
        "heatingorsystemtypeid": "coalesce(heatingorsystemtypeid, 24)",
        "heatingorsystemdesc": "coalesce(heatingorsystemdesc, 'Yes')",
        "structuretaxvaluedollarcnt": "coalesce(structuretaxvaluedollarcnt, taxvaluedollarcnt - landtaxvaluedollarcnt)",
    }
    filled = ", ".join(f"{fills.get(c, c)} AS {c}" for c in judged)
    county = "CASE fips " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in COUNTY_NAMES.items()) + " END"
    text = "CAST(rawcensustractandblock AS VARCHAR)"
    padded = f"CASE WHEN length({text}) >= 18 THEN {text} ELSE rpad({text}, 18, '0') END"
    complete = " AND ".join(f"(NOT k_{c} OR {c} IS NOT NULL)" for c in judged if c != "fips")
    repaired = (
        "CASE WHEN roomcnt < bathroomcnt + bedroomcnt THEN bedroomcnt + round_even(bathroomcnt, 0) ELSE roomcnt END"
    )
    out = {
        "parcelid": "parcelid", "yearbuilt": "yearbuilt", "age": f"{AS_OF_YEAR} - yearbuilt",
        "old_home": f"{AS_OF_YEAR} - yearbuilt > {OLD_HOME_AGE}", "bathroomcnt": "bathroomcnt",
        "bedroomcnt": "bedroomcnt", "roomcnt": "roomcnt", "garagecarcnt": "garagecarcnt",
        "has_garage": "garagecarcnt > 0", "calculatedfinishedsquarefeet": "calculatedfinishedsquarefeet",
        "latitude": "latitude", "longitude": "longitude", "county": "county",
        "regionidzip": "CAST(regionidzip AS BIGINT)", "rtb_tract": "rtb_tract",
        "propertylandusedesc": "propertylandusedesc", "airconditioningdesc": "airconditioningdesc",
        "heatingorsystemdesc": "heatingorsystemdesc", "taxvaluedollarcnt": "taxvaluedollarcnt",
        "structuretaxvaluedollarcnt": "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt": "landtaxvaluedollarcnt",
        "taxamount": "taxamount", "logerror": "logerror",
        "trx_month": "CAST(substr(transactiondate, 6, 2) AS BIGINT)", "trx_date": "substr(transactiondate, 6, 5)",
        "transactiondate": "transactiondate",
    }
    final = ", ".join(f"{expr} AS {name}" for name, expr in out.items())
    return (
        f"WITH acq AS ({ACQUIRED_SQL}), "
        f"f1 AS (SELECT * FROM acq WHERE (unitcnt IS NULL OR unitcnt = 1) AND propertylandusetypeid IN ({land_use})), "
        f"cnt AS (SELECT count(*) AS n, {counts} FROM f1), "
        f"kf AS (SELECT *, {kept} FROM cnt), "
        f"kn AS (SELECT *, {n_kept} AS n_kept FROM kf), "
        f"f3 AS (SELECT f1.*, kn.* FROM f1, kn WHERE {present} >= round_even(0.75 * n_kept, 0)), "
        f"f4 AS (SELECT parcelid, {filled}, {', '.join('k_' + c for c in judged)} FROM f3), "
        f"f5 AS (SELECT *, {county} AS county, CAST(substr({padded}, 5, 7) AS DOUBLE) AS rtb_tract FROM f4), "
        f"f6 AS (SELECT * FROM f5 WHERE regionidzip IS NOT NULL AND regionidzip < {ZIP_LIMIT} "
        f"AND {complete} AND county IS NOT NULL AND rtb_tract IS NOT NULL), "
        f"f7 AS (SELECT * REPLACE ({repaired} AS roomcnt) FROM f6) "
        f"SELECT {final} FROM f7 WHERE roomcnt > 0"
    )


# The clean modelling table in plain SQL (DuckDB dialect), over the source tables as views.
CLEAN_SQL = _clean_sql()


def _sparse_report_sql() -> str:
    remaining = [c for c, _ in ACQUIRED_COLUMNS if c not in PREPARE_DROP]
    land_use = ", ".join(str(v) for v in SINGLE_UNIT_LAND_USE)
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count({c}) AS non_null, "
        f"CAST(round_even({COLUMN_KEEP_SHARE} * count(*), 0) AS BIGINT) AS threshold, "
        f"count({c}) >= round_even({COLUMN_KEEP_SHARE} * count(*), 0) AS kept FROM f1"
        for c in remaining
    )
    return (
        f"WITH acq AS ({ACQUIRED_SQL}), "
        f"f1 AS (SELECT * FROM acq WHERE (unitcnt IS NULL OR unitcnt = 1) AND propertylandusetypeid IN ({land_use})) {parts}"
    )


# Present values of each column after the single-home filter and column drops, against the keep threshold.
SPARSE_COLUMN_REPORT_SQL = _sparse_report_sql()


def _basic_sql() -> str:
    """The second cleaning recipe in plain SQL (DuckDB dialect); parcelid counts in the row rule."""
    acquired = [c for c, _ in ACQUIRED_COLUMNS]
    judged = [c for c in acquired if c not in PREPARE_BASIC_DROP]
    land_use = ", ".join(str(v) for v in SINGLE_UNIT_LAND_USE)
    counts = ", ".join(f"count({c}) AS n_{c}" for c in judged)
    kept = ", ".join(f"(n_{c} >= round_even(0.3 * n, 0)) AS k_{c}" for c in judged)
    n_kept = " + ".join(f"k_{c}::INT" for c in judged)
    present = " + ".join(f"(k_{c} AND {c} IS NOT NULL)::INT" for c in judged)
    fills = {
        "fullbathcnt": "coalesce(fullbathcnt, round_even(bathroomcnt, 0) - 1)",
        "garagecarcnt": "coalesce(garagecarcnt, 0)",
        "airconditioningtypeid": "coalesce(airconditioningtypeid, 5)",
        "airconditioningdesc": "coalesce(airconditioningdesc, 'None')",
        "heatingorsystemtypeid": "coalesce(heatingorsystemtypeid, 24)",
        "heatingorsystemdesc": "coalesce(heatingorsystemdesc, 'Yes')",
        "structuretaxvaluedollarcnt": "coalesce(structuretaxvaluedollarcnt, taxvaluedollarcnt - landtaxvaluedollarcnt)",
    }
    filled = ", ".join(f"{fills.get(c, c)} AS {c}" for c in judged)
    complete = " AND ".join(f"(NOT k_{c} OR {c} IS NOT NULL)" for c in judged)
    return (
        f"WITH acq AS ({ACQUIRED_SQL}), "
        f"f1 AS (SELECT * FROM acq WHERE (unitcnt IS NULL OR unitcnt = 1) AND propertylandusetypeid IN ({land_use})), "
        f"cnt AS (SELECT count(*) AS n, {counts} FROM f1), "
        f"kf AS (SELECT *, {kept} FROM cnt), "
        f"kn AS (SELECT *, {n_kept} AS n_kept FROM kf), "
        f"f3 AS (SELECT f1.*, kn.* FROM f1, kn WHERE {present} >= round_even(0.75 * n_kept, 0)), "
        f"f4 AS (SELECT {filled}, {', '.join('k_' + c for c in judged)} FROM f3) "
        f"SELECT {', '.join(BASIC_COLUMNS)} FROM f4 WHERE {complete}"
    )


# The second cleaning recipe in plain SQL (DuckDB dialect), over the source tables as views.
BASIC_SQL = _basic_sql()
