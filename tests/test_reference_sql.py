"""Jobs against their reference SQL in DuckDB, on the small tables and on the odd copy."""

from __future__ import annotations

import pytest

from parcelkit.plans import audit, explore, feeds, modelling, profiles, recipe, reports
from tests.conftest import assert_frames_match, duck

CASES = {
    "parcel_audit": (audit.parcel_audit, audit.PARCEL_AUDIT_SQL),
    "error_segments": (audit.error_segments, audit.ERROR_SEGMENTS_SQL),
    "acquire": (recipe.acquire_properties, recipe.ACQUIRED_SQL),
    "prepare": (recipe.prepare_properties, recipe.CLEAN_SQL),
    "sparse_column_report": (recipe.sparse_column_report_job, recipe.SPARSE_COLUMN_REPORT_SQL),
    "describe": (profiles.describe_numeric_job, profiles.DESCRIBE_NUMERIC_SQL),
    "nulls_by_col": (profiles.nulls_by_col_job, profiles.NULLS_BY_COL_SQL),
    "nulls_by_row": (profiles.nulls_by_row_job, profiles.NULLS_BY_ROW_SQL),
    "table_info": (profiles.table_info_job, profiles.TABLE_INFO_SQL),
    "value_counts": (profiles.value_counts_job, profiles.VALUE_COUNTS_SQL),
    "zip_value_summary": (profiles.zip_value_summary_job, profiles.ZIP_VALUE_SUMMARY_SQL),
    "census_code_parts": (profiles.census_code_parts_job, profiles.CENSUS_CODE_PARTS_SQL),
    "exact_quantiles": (profiles.exact_quantiles_job, profiles.EXACT_QUANTILES_SQL),
    "outlier_counts": (profiles.outlier_counts_job, profiles.OUTLIER_COUNTS_SQL),
    "iqr_filter": (profiles.iqr_filter_job, profiles.IQR_FILTER_SQL),
    "midrank": (profiles.midrank_job, profiles.MIDRANK_SQL),
    "zip_logerror_mean": (profiles.zip_logerror_mean_job, profiles.ZIP_LOGERROR_MEAN_SQL),
    "histogram": (explore.histogram_job, profiles.HISTOGRAM_SQL),
    "shape_check": (profiles.shape_check_job, profiles.SHAPE_CHECK_SQL),
    "one_hot_county": (profiles.one_hot_county_job, profiles.ONE_HOT_COUNTY_SQL),
    "polynomial_features": (profiles.polynomial_features_job, profiles.POLYNOMIAL_FEATURES_SQL),
    "corr_matrix": (profiles.corr_matrix_job, profiles.CORR_MATRIX_SQL),
    "corr_ranking": (profiles.corr_ranking_job, profiles.CORR_RANKING_SQL),
    "scatter_density": (explore.scatter_density_job, profiles.SCATTER_DENSITY_SQL),
    "quantile_trim": (modelling.quantile_trim_job, modelling.QUANTILE_TRIM_SQL),
    "split_data": (modelling.split_job, modelling.SPLIT_DATA_SQL),
    "minmax_scale": (modelling.minmax_scale, modelling.MINMAX_SCALE_SQL),
    "standard_scale": (modelling.standard_scale, modelling.STANDARD_SCALE_SQL),
    "robust_scale": (modelling.robust_scale, modelling.ROBUST_SCALE_SQL),
    "mean_baseline": (modelling.mean_baseline_job, modelling.MEAN_BASELINE_SQL),
    "value_histogram": (explore.value_histogram_job, explore.VALUE_HISTOGRAM_SQL),
    "geo_value_grid": (explore.geo_value_grid_job, explore.GEO_VALUE_GRID_SQL),
    "outlier_flags": (profiles.outlier_flags_job, profiles.OUTLIER_FLAGS_SQL),
    "logerror_correlation_bars": (explore.logerror_correlation_bars_job, explore.LOGERROR_CORRELATION_BARS_SQL),
    "prepare_basic": (recipe.prepare_properties_basic, recipe.BASIC_SQL),
    "ingest_sales": (feeds.ingest_sales, feeds.VALID_SALES_SQL),
    "csv_sink": (feeds.csv_sink, recipe.CLEAN_SQL),
    "wrangle": (recipe.wrangle_properties, recipe.CLEAN_SQL),
    "county_month_value_index": (reports.county_month_value_index_job, reports.COUNTY_MONTH_VALUE_INDEX_SQL),
    "zip_error_drift": (reports.zip_error_drift_job, reports.ZIP_ERROR_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    got = job(spark, small_dir).toPandas()
    want = duck(small_dir).execute(sql).df()
    assert_frames_match(got, want)
    spark.catalog.clearCache()


@pytest.mark.parametrize("name", ["acquire", "parcel_audit", "error_segments", "prepare", "prepare_basic", "ingest_sales", "describe", "nulls_by_row", "value_counts", "zip_value_summary",
                                  "census_code_parts", "iqr_filter", "split_data", "minmax_scale",
                                  "zip_error_drift"])
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    got = job(spark, odd_dir).toPandas()
    want = duck(odd_dir).execute(sql).df()
    assert_frames_match(got, want)
    spark.catalog.clearCache()
