"""Profiles of the raw parcel table and of the clean modelling table.

Raw-table profiles (shape, summaries, value frequencies, missing data, census
codes, per-zip value summary) read ``properties_2017`` directly.  Clean-table
profiles (ranks, quantiles, outliers, encodings, correlations, shapes) read the
clean table produced by the property recipe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions.census import code_block, code_extra, code_tract, padded_code
from parcelkit.operators.features import one_hot, polynomial_features
from parcelkit.operators.outliers import add_outlier_flags, iqr_filter, outlier_counts
from parcelkit.operators.profile import (
    describe,
    group_value_summary,
    nulls_by_col,
    nulls_by_row,
    table_info,
    text_columns,
    value_counts,
)
from parcelkit.operators.ranks import approx_quantiles, exact_quantiles, midrank_columns
from parcelkit.operators.stats import corr_matrix, rank_within, shape_stats
from parcelkit.plans import recipe
from parcelkit.plans.explore import correlated_cols, numeric_cols
from parcelkit.plans.recipe import CLEAN_COLUMNS, CLEAN_SQL
from parcelkit.plans.sqltext import histogram_sql, long_clean as _long_clean
from parcelkit.sources.tables import PROPERTY_COLUMNS, read_properties

KEY = "parcelid"
# The eleven columns whose 1.5 IQR outliers are removed by the IQR filter.
IQR_COLUMNS = [
    "roomcnt", "logerror", "structuretaxvaluedollarcnt", "landtaxvaluedollarcnt",
    "calculatedfinishedsquarefeet", "taxamount", "bathroomcnt", "yearbuilt",
    "taxvaluedollarcnt", "bedroomcnt", "garagecarcnt",
]
IQR_K = 1.5
# Probabilities used by the trims and fences.
PROFILE_PROBS = [0.005, 0.25, 0.5, 0.75, 0.98, 0.99, 0.9965]
APPROX_RANK_ERROR = 0.001
COUNTY_LEVELS = ["LA", "Orange", "Ventura"]
POLY_FEATURES = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet"]


# ---------------------------------------------------------------- raw parcel table


def census_code_parts(properties: DataFrame) -> DataFrame:
    full = padded_code(F.col("rawcensustractandblock"))
    return properties.select("id", full.alias("rtb_full")).select(
        "id", "rtb_full", code_tract(F.col("rtb_full")).alias("rtb_tract"),
        code_block(F.col("rtb_full")).alias("rtb_block"), code_extra(F.col("rtb_full")).alias("rtb_extra"),
    )


def census_code_parts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_code_parts(read_properties(spark, source_dir))


def table_info_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_info(read_properties(spark, source_dir))


def describe_numeric_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe(read_properties(spark, source_dir))


def value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    props = read_properties(spark, source_dir)
    return value_counts(props, text_columns(props), dropna=False)


def nulls_by_col_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nulls_by_col(read_properties(spark, source_dir))


def nulls_by_row_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nulls_by_row(read_properties(spark, source_dir), "id")


def zip_value_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_value_summary(read_properties(spark, source_dir), "regionidzip", KEY, "taxvaluedollarcnt")


# ---------------------------------------------------------------- clean table


def midrank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = recipe.clean_parcels(spark, source_dir)
    ranked = midrank_columns(clean, KEY, ["logerror", "taxvaluedollarcnt"])
    return ranked.select(KEY, F.col("logerror_rank"), F.col("taxvaluedollarcnt_rank").alias("value_rank"))


def outlier_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = recipe.clean_parcels(spark, source_dir)
    cols = numeric_cols(clean)
    return add_outlier_flags(clean, cols, IQR_K).select(KEY, *[f"{c}_outliers" for c in cols])


def outlier_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = recipe.clean_parcels(spark, source_dir)
    return outlier_counts(clean, numeric_cols(clean), IQR_K)


def iqr_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return iqr_filter(recipe.clean_parcels(spark, source_dir), IQR_COLUMNS, IQR_K)


def approx_iqr_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return iqr_filter(recipe.clean_parcels(spark, source_dir), IQR_COLUMNS, IQR_K, rank_error=APPROX_RANK_ERROR)


def exact_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = recipe.clean_parcels(spark, source_dir)
    return exact_quantiles(clean, numeric_cols(clean), PROFILE_PROBS)


def approx_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = recipe.clean_parcels(spark, source_dir)
    return approx_quantiles(clean, numeric_cols(clean), PROFILE_PROBS, APPROX_RANK_ERROR)


def one_hot_county_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = recipe.clean_parcels(spark, source_dir).select(KEY, "county")
    return one_hot(clean, ["county"], levels={"county": COUNTY_LEVELS})


def one_hot_all_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text column of the clean table (dates included) with an indicator per level."""
    return one_hot(recipe.clean_parcels(spark, source_dir))


def polynomial_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return polynomial_features(recipe.clean_parcels(spark, source_dir), POLY_FEATURES, 2, keep=[KEY])


def zip_logerror_mean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = recipe.clean_parcels(spark, source_dir)
    return clean.groupBy("regionidzip").agg(F.count("*").alias("zip_count"), F.avg("logerror").alias("logerror_mean"))


def corr_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = recipe.clean_parcels(spark, source_dir)
    return corr_matrix(clean, correlated_cols(clean))


def corr_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rank_within(corr_matrix_job(spark, source_dir), "col_a", by="r", tie="col_b").select("col_a", "col_b", "r", "rank")


def shape_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = recipe.clean_parcels(spark, source_dir)
    return shape_stats(clean, numeric_cols(clean))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
#
# Plain SQL over the source tables as views, stating what each profile returns.



def _clean_value(c: str, t: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if t == "double" else c


_RAW_NUMERIC = [(c, t) for c, t in PROPERTY_COLUMNS if t in ("int", "bigint", "double")]
_RAW_TEXT = [c for c, t in PROPERTY_COLUMNS if t == "string"]
_CLEAN_NUMERIC = [c for c, t in CLEAN_COLUMNS if t in ("double", "bigint") and c != KEY]


def _long_raw(cols) -> str:
    parts = [f"SELECT '{c}' AS col, CAST({_clean_value(c, t)} AS DOUBLE) AS x FROM properties_2017" for c, t in cols]
    return " UNION ALL ".join(parts)


DESCRIBE_NUMERIC_SQL = (
    f"SELECT col AS \"column\", count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, "
    f"min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, "
    f"max(x) AS max FROM ({_long_raw(_RAW_NUMERIC)}) GROUP BY col"
)

NULLS_BY_COL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_clean_value(c, t)} IS NULL) AS num_rows_missing, "
    f"100.0 * count(*) FILTER (WHERE {_clean_value(c, t)} IS NULL) / count(*) AS percent_rows_missing FROM properties_2017"
    for c, t in PROPERTY_COLUMNS
)

_MISSING_PER_ROW = " + ".join(f"({_clean_value(c, t)} IS NULL)::INT" for c, t in PROPERTY_COLUMNS)
NULLS_BY_ROW_SQL = (
    f"SELECT id, CAST({_MISSING_PER_ROW} AS INT) AS num_cols_missing, "
    f"100.0 * ({_MISSING_PER_ROW}) / {len(PROPERTY_COLUMNS)} AS percent_cols_missing FROM properties_2017"
)

TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({i + 1} AS INT) AS position, '{t}' AS data_type, "
    f"count({_clean_value(c, t)}) AS non_null, count(*) AS rows, CAST({len(PROPERTY_COLUMNS)} AS INT) AS columns FROM properties_2017"
    for i, (c, t) in enumerate(PROPERTY_COLUMNS)
)

VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS count, count(*) / (SELECT count(*) FROM properties_2017) AS share "
    f"FROM properties_2017 GROUP BY {c}"
    for c in _RAW_TEXT
)

ZIP_VALUE_SUMMARY_SQL = (
    "SELECT regionidzip, count(*) AS n_rows, count(DISTINCT parcelid) AS n_parcels, count(v) AS n_valued, "
    "avg(v) AS mean_value, max(v) AS max_value FROM (SELECT regionidzip, parcelid, "
    "CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS v FROM properties_2017) GROUP BY regionidzip"
)

_RTB_TEXT = "CAST(rawcensustractandblock AS VARCHAR)"
_RTB_FULL = f"CASE WHEN length({_RTB_TEXT}) >= 18 THEN {_RTB_TEXT} ELSE rpad({_RTB_TEXT}, 18, '0') END"
CENSUS_CODE_PARTS_SQL = (
    f"SELECT id, rtb_full, substr(rtb_full, 5, 7) AS rtb_tract, substr(rtb_full, 12, 4) AS rtb_block, "
    f"substr(rtb_full, 16) AS rtb_extra FROM (SELECT id, {_RTB_FULL} AS rtb_full FROM properties_2017)"
)

_PROBS_SQL = ", ".join(str(p) for p in PROFILE_PROBS)
EXACT_QUANTILES_SQL = (
    f"WITH clean AS ({CLEAN_SQL}), long AS ({_long_clean(_CLEAN_NUMERIC)}), "
    f"q AS (SELECT col, [{_PROBS_SQL}] AS ps, quantile_cont(x, [{_PROBS_SQL}]) AS qs FROM long WHERE x IS NOT NULL GROUP BY col) "
    f"SELECT col AS \"column\", unnest(ps) AS p, unnest(qs) AS value FROM q"
)

_FENCES = (
    "SELECT col, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM long WHERE x IS NOT NULL GROUP BY col"
)
OUTLIER_COUNTS_SQL = (
    f"WITH clean AS ({CLEAN_SQL}), long AS ({_long_clean(_CLEAN_NUMERIC)}), f AS ({_FENCES}), "
    f"g AS (SELECT col, q1, q3, q1 - {IQR_K} * (q3 - q1) AS lower, q3 + {IQR_K} * (q3 - q1) AS upper FROM f) "
    f"SELECT g.col AS \"column\", q1, q3, lower, upper, count(*) FILTER (WHERE x < lower) AS n_low, "
    f"count(*) FILTER (WHERE x > upper) AS n_high, count(*) FILTER (WHERE x < lower OR x > upper) AS n_outliers "
    f"FROM g JOIN long USING (col) GROUP BY g.col, q1, q3, lower, upper"
)

_CLEAN_NAMES = ", ".join(c for c, _ in CLEAN_COLUMNS)
IQR_FILTER_SQL = (
    f"WITH clean AS ({CLEAN_SQL}), long AS ({_long_clean(IQR_COLUMNS)}), f AS ({_FENCES}), "
    f"bad AS (SELECT DISTINCT parcelid FROM long JOIN f USING (col) "
    f"WHERE x > q3 + {IQR_K} * (q3 - q1) OR x < q1 - {IQR_K} * (q3 - q1)) "
    f"SELECT {_CLEAN_NAMES} FROM clean WHERE parcelid NOT IN (SELECT parcelid FROM bad)"
)

MIDRANK_SQL = (
    f"WITH clean AS ({CLEAN_SQL}) SELECT parcelid, "
    "CAST(rank() OVER (ORDER BY logerror) + (count(*) OVER (PARTITION BY logerror) - 1) / 2.0 AS DOUBLE) AS logerror_rank, "
    "CAST(rank() OVER (ORDER BY taxvaluedollarcnt) + (count(*) OVER (PARTITION BY taxvaluedollarcnt) - 1) / 2.0 AS DOUBLE) "
    "AS value_rank FROM clean"
)

ZIP_LOGERROR_MEAN_SQL = (
    f"WITH clean AS ({CLEAN_SQL}) SELECT regionidzip, count(*) AS zip_count, avg(logerror) AS logerror_mean "
    "FROM clean GROUP BY regionidzip"
)


HISTOGRAM_SQL = f"WITH clean AS ({CLEAN_SQL}), " + histogram_sql("clean", _CLEAN_NUMERIC, 20)

SHAPE_CHECK_SQL = (
    f"WITH clean AS ({CLEAN_SQL}), long AS ({_long_clean(_CLEAN_NUMERIC)}), "
    "m AS (SELECT col, count(x) AS n, var_pop(x) AS m2, skewness(x) AS sk, kurtosis(x) AS ku FROM long GROUP BY col) "
    "SELECT col AS \"column\", n, CASE WHEN n >= 4 AND m2 > 0 THEN sk END AS skew, "
    "CASE WHEN n >= 4 AND m2 > 0 THEN ku END AS kurtosis, "
    "CASE WHEN n >= 4 AND m2 > 0 THEN abs(sk) <= 2 AND abs(ku) <= 7 END AS within FROM m"
)

ONE_HOT_COUNTY_SQL = f"WITH clean AS ({CLEAN_SQL}) SELECT parcelid, county, " + ", ".join(
    f"CAST(coalesce(county = '{lv}', false) AS INT) AS county_{lv}" for lv in COUNTY_LEVELS
) + " FROM clean"


def _poly_sql() -> str:
    from parcelkit.operators.features import monomial_name, monomials

    terms = []
    for m in monomials(POLY_FEATURES, 2):
        expr = " * ".join(f"CAST({c} AS DOUBLE)" for c in m) if m else "1.0"
        terms.append(f"{expr} AS {monomial_name(m)}")
    return f"WITH clean AS ({CLEAN_SQL}) SELECT parcelid, {', '.join(terms)} FROM clean"


POLYNOMIAL_FEATURES_SQL = _poly_sql()

_CORR_COLS = [c for c, t in CLEAN_COLUMNS if c != KEY and t in ("double", "bigint", "boolean")]
_CORR_LONG = " UNION ALL ".join(f"SELECT parcelid, '{c}' AS col, CAST(CAST({c} AS INT) AS DOUBLE) AS x FROM clean"
                                if t == "boolean" else f"SELECT parcelid, '{c}' AS col, CAST({c} AS DOUBLE) AS x FROM clean"
                                for c, t in CLEAN_COLUMNS if c in _CORR_COLS)
CORR_MATRIX_SQL = (
    f"WITH clean AS ({CLEAN_SQL}), long AS ({_CORR_LONG}) "
    "SELECT a.col AS col_a, b.col AS col_b, CASE WHEN stddev_samp(a.x) > 0 AND stddev_samp(b.x) > 0 "
    "THEN CASE WHEN a.col = b.col THEN 1.0 ELSE covar_samp(a.x, b.x) / (stddev_samp(a.x) * stddev_samp(b.x)) END END AS r "
    "FROM long a JOIN long b ON a.parcelid = b.parcelid AND a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY a.col, b.col"
)

CORR_RANKING_SQL = (
    f"SELECT col_a, col_b, r, CAST(row_number() OVER (PARTITION BY col_a ORDER BY r DESC NULLS LAST, col_b) AS INT) AS rank "
    f"FROM ({CORR_MATRIX_SQL})"
)

SCATTER_DENSITY_SQL = (
    f"WITH clean AS ({CLEAN_SQL}), p AS (SELECT logerror AS x, calculatedfinishedsquarefeet AS y FROM clean "
    "WHERE logerror IS NOT NULL AND calculatedfinishedsquarefeet IS NOT NULL), "
    "r0 AS (SELECT min(x) AS xa0, max(x) AS xb0, min(y) AS ya0, max(y) AS yb0 FROM p), "
    "r AS (SELECT CASE WHEN xa0 = xb0 THEN xa0 - 0.5 ELSE xa0 END AS xa, CASE WHEN xa0 = xb0 THEN xb0 + 0.5 ELSE xb0 END AS xb, "
    "CASE WHEN ya0 = yb0 THEN ya0 - 0.5 ELSE ya0 END AS ya, CASE WHEN ya0 = yb0 THEN yb0 + 0.5 ELSE yb0 END AS yb FROM r0) "
    "SELECT CAST(least(20, floor(20 * (x - xa) / (xb - xa)) + 1) AS INT) AS x_bin, "
    "CAST(least(20, floor(20 * (y - ya) / (yb - ya)) + 1) AS INT) AS y_bin, count(*) AS count FROM p, r GROUP BY x_bin, y_bin"
)

OUTLIER_FLAGS_SQL = (
    f"WITH clean AS ({CLEAN_SQL}), long AS ({_long_clean(_CLEAN_NUMERIC)}), f AS ({_FENCES}), "
    + ", ".join(
        f"f_{c} AS (SELECT q1 - {IQR_K} * (q3 - q1) AS lo, q3 + {IQR_K} * (q3 - q1) AS hi FROM f WHERE col = '{c}')"
        for c in _CLEAN_NUMERIC
    )
    + " SELECT parcelid, "
    + ", ".join(
        f"coalesce({c} > (SELECT hi FROM f_{c}) OR {c} < (SELECT lo FROM f_{c}), false) AS {c}_outliers" for c in _CLEAN_NUMERIC
    )
    + " FROM clean"
)
