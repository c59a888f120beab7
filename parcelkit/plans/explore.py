"""The exploration recipe: what moves log error and assessed value on the train split?

Every test runs on the train rows of the trimmed and split clean table (the
trim comes before the split, as in the modelling recipe).  Each function
returns a small result table; the heavy work (ranking, grouping, binning) is
done by the generic operators in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.charts import density_grid, geo_grid, histogram, trend_line
from parcelkit.operators.stats import (
    corr_matrix,
    group_ttest,
    kruskal_wallis,
    line_fit,
    mann_whitney,
    numeric_columns,
    normal_tail,
    rank_sums,
    rank_within,
    rho_p_value,
    spearman,
)
from parcelkit.plans import recipe
from parcelkit.plans.modelling import KEY, split_parcels

TARGET = "logerror"
VALUE = "taxvaluedollarcnt"
COUNTIES = ["LA", "Orange", "Ventura"]
# Air-conditioning descriptions compared by the Kruskal-Wallis test.
AIRCON_TYPES = ["None", "Central", "Yes", "Wall Unit"]
FLAGS = ["old_home", "has_garage"]
REPORT_FEATURES = ["calculatedfinishedsquarefeet", "age", "roomcnt"]
LOGERROR_SPEARMAN = ["taxvaluedollarcnt", "yearbuilt", "calculatedfinishedsquarefeet"]
VALUE_BINS = 200
COLUMN_BINS = 20


def numeric_cols(df: DataFrame) -> list[str]:
    """Double and bigint columns other than the key."""
    return [f.name for f in df.schema.fields if f.name != KEY and f.dataType.simpleString() in ("double", "bigint")]


def correlated_cols(df: DataFrame) -> list[str]:
    """Numeric columns and the boolean flags (as 0/1)."""
    return numeric_columns(df, exclude=[KEY], include_bool=True)


def train_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_parcels(spark, source_dir).where(F.col("split") == "train")


# ---------------------------------------------------------------- tests on train rows


def spearman_logerror(train: DataFrame) -> DataFrame:
    xs = [c for c in numeric_cols(train) if c != TARGET]
    return spearman(train, xs, TARGET, KEY).select("x", "n", "rho", "p_value")


def mann_whitney_flags(train: DataFrame) -> DataFrame:
    return mann_whitney(train, FLAGS, TARGET, against="all")


def one_sided_error_tests(train: DataFrame) -> DataFrame:
    """Does log error rise or fall with each column, and is it higher or lower for flagged parcels?"""

    def both_ways(p_value) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(a).alias("alternative"), p_value(a).alias("p_value")) for a in ("greater", "less")]))

    rho = spearman_logerror(train)
    rho = rho.select(F.lit("spearman").alias("test"), "x", "n", F.col("rho").alias("statistic"),
                     both_ways(lambda a: rho_p_value(F.col("rho"), F.col("n"), a)).alias("p"))
    sums = rank_sums(train, FLAGS, TARGET)
    flags = sums.select(F.lit("mann_whitney").alias("test"), F.col("flag").alias("x"), F.col("n1").alias("n"),
                        F.col("u").alias("statistic"), both_ways(normal_tail).alias("p"))
    return rho.unionByName(flags).select("test", "x", "p.alternative", "n", "statistic", "p.p_value")


def aircon_error_density(train: DataFrame) -> DataFrame:
    """Parcels per bin of log error and air-conditioning description."""
    grid = density_grid(train, TARGET, "airconditioningdesc", COLUMN_BINS)
    return grid.select("x_bin", F.col("y_bin").alias("airconditioningdesc"), "count")


def kruskal_county(train: DataFrame, value: str = TARGET) -> DataFrame:
    return kruskal_wallis(train, "county", value, COUNTIES)


def kruskal_aircon(train: DataFrame) -> DataFrame:
    return kruskal_wallis(train, "airconditioningdesc", TARGET, AIRCON_TYPES)


def zip_ttest(train: DataFrame) -> DataFrame:
    out = group_ttest(train, "regionidzip", TARGET, ("zipcode", "zip_count", "le_mean", "t_test_t", "t_test_p"))
    return out.select(F.col("zipcode").cast("bigint").alias("zipcode"), "zip_count", "le_mean", "t_test_t", "t_test_p").orderBy(
        F.col("zip_count").desc(), F.col("zipcode").asc()
    )


def feature_target_report(train: DataFrame) -> DataFrame:
    """Spearman of value against each feature, and the least-squares line of value on it."""
    ranks = spearman(train, REPORT_FEATURES, VALUE, KEY)
    lines = None
    for x in REPORT_FEATURES:
        rows = train.where(F.col("roomcnt") > 0) if x == "roomcnt" else train
        fit = line_fit(rows, x, VALUE).select(F.lit(x).alias("x"), "slope", "intercept", "r2")
        lines = fit if lines is None else lines.unionByName(fit)
    return ranks.join(lines, "x", "left").select("x", "n", "rho", "p_value", "slope", "intercept", "r2")


def location_report(train: DataFrame) -> DataFrame:
    per = (
        train.where(F.col("county").isin(COUNTIES))
        .groupBy("county")
        .agg(F.count("*").alias("n"), F.avg(VALUE).alias("mean_value"))
    )
    test = kruskal_county(train, VALUE).select("h", "p_value")
    return per.crossJoin(F.broadcast(test)).select("county", "n", "mean_value", "h", "p_value")


def value_histogram(train: DataFrame) -> DataFrame:
    return histogram(train, [VALUE], VALUE_BINS).select("bin", "lo", "hi", "count")


def logerror_correlation_bars(train: DataFrame) -> DataFrame:
    cols = correlated_cols(train)
    pairs = corr_matrix(train, cols).where(F.col("col_a") == TARGET)
    ranked = rank_within(pairs, "col_a", by="r", tie="col_b")
    return ranked.select(F.col("col_b").alias("column"), "r", "rank")


def explore_logerror(train: DataFrame) -> DataFrame:
    """Kruskal-Wallis of log error by county and air conditioning; Spearman with value, year and area."""
    county = kruskal_county(train).select(
        F.lit("kruskal").alias("test"), F.lit("county").alias("x"), "n", F.col("h").alias("statistic"), "p_value"
    )
    aircon = kruskal_aircon(train).select(
        F.lit("kruskal").alias("test"), F.lit("airconditioningdesc").alias("x"), "n", F.col("h").alias("statistic"), "p_value"
    )
    rho = spearman(train, LOGERROR_SPEARMAN, TARGET, KEY).select(
        F.lit("spearman").alias("test"), "x", "n", F.col("rho").alias("statistic"), "p_value"
    )
    out = county.unionByName(aircon).unionByName(rho)
    return out.select("test", "x", F.lit(TARGET).alias("y"), "n", "statistic", "p_value")


# ---------------------------------------------------------------- jobs over a source folder


def spearman_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return spearman_logerror(train_rows(spark, source_dir))


def mann_whitney_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mann_whitney_flags(train_rows(spark, source_dir))


def one_sided_error_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return one_sided_error_tests(train_rows(spark, source_dir))


def aircon_error_density_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return aircon_error_density(train_rows(spark, source_dir))


def kruskal_wallis_county_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kruskal_county(train_rows(spark, source_dir))


def kruskal_wallis_aircon_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kruskal_aircon(train_rows(spark, source_dir))


def group_ttest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_ttest(train_rows(spark, source_dir))


def feature_target_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_target_report(train_rows(spark, source_dir))


def location_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return location_report(train_rows(spark, source_dir))


def trend_line_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trend_line(train_rows(spark, source_dir), "calculatedfinishedsquarefeet", VALUE)


def geo_value_grid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo_grid(train_rows(spark, source_dir), "county", VALUE, TARGET)


def value_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_histogram(train_rows(spark, source_dir))


def logerror_correlation_bars_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return logerror_correlation_bars(train_rows(spark, source_dir))


def explore_logerror_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore_logerror(train_rows(spark, source_dir))


# ---------------------------------------------------------------- profiles of the clean table


def scatter_density_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return density_grid(recipe.clean_parcels(spark, source_dir), TARGET, "calculatedfinishedsquarefeet", COLUMN_BINS)


def histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = recipe.clean_parcels(spark, source_dir)
    return histogram(clean, numeric_cols(clean), COLUMN_BINS)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


def _train_sql(rest: str) -> str:
    """``rest`` after the CTEs ending in ``train``: a SELECT, or further CTEs starting with a comma."""
    from parcelkit.plans.modelling import SPLIT_CTES

    return f"WITH {SPLIT_CTES}, train AS (SELECT * FROM split WHERE split = 'train'){rest if rest.startswith(',') else ' ' + rest}"


def _value_histogram_sql() -> str:
    from parcelkit.plans.modelling import SPLIT_CTES
    from parcelkit.plans.sqltext import histogram_sql

    return f"WITH {SPLIT_CTES}, train AS (SELECT * FROM split WHERE split = 'train'), " + histogram_sql(
        "train", [VALUE], VALUE_BINS, with_column=False
    )


# Assessed value of train rows in 200 equal-width bins.
VALUE_HISTOGRAM_SQL = _value_histogram_sql()
# Train parcels per county and 0.05 degree cell.
GEO_VALUE_GRID_SQL = _train_sql(
    "SELECT county, CAST(floor(latitude / 50000.0) AS BIGINT) AS lat_cell, CAST(floor(longitude / 50000.0) AS BIGINT) AS lon_cell, "
    f"count(*) AS n, avg({VALUE}) AS mean_value, max({VALUE}) AS max_value, avg(abs({TARGET})) AS mean_abs_logerror "
    "FROM train WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"
)


def _correlation_bars_sql() -> str:
    from parcelkit.plans.recipe import CLEAN_COLUMNS

    cols = [(c, t) for c, t in CLEAN_COLUMNS if c != KEY and t in ("double", "bigint", "boolean")]
    long = " UNION ALL ".join(
        f"SELECT parcelid, '{c}' AS col, CAST({f'CAST({c} AS INT)' if t == 'boolean' else c} AS DOUBLE) AS x FROM train"
        for c, t in cols
    )
    return _train_sql(
        f", long AS ({long}), y AS (SELECT parcelid, {TARGET} AS y FROM train WHERE {TARGET} IS NOT NULL), "
        "r AS (SELECT col, CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN CASE WHEN col = "
        f"'{TARGET}' THEN 1.0 ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END END AS r "
        "FROM long JOIN y USING (parcelid) WHERE x IS NOT NULL GROUP BY col) "
        'SELECT col AS "column", r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, col) AS INT) AS rank FROM r'
    )


# Correlation of each numeric and boolean train column with log error, ranked.
LOGERROR_CORRELATION_BARS_SQL = _correlation_bars_sql()
