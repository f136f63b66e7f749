"""Tests that each job with a SQL equivalent matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelcast.plans import (
    backfill,
    features,
    features_sql,
    ingest,
    ingest_sql,
    inspection,
    inspection_sql,
    maintenance,
    maintenance_sql,
    panels,
    panels_sql,
    text,
    text_sql,
)
from panelcast.streaming import late_reports, results_sql, sales
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    inspection.input_profile: inspection_sql.INPUT_PROFILE,
    inspection.input_integrity_report: inspection_sql.INPUT_INTEGRITY_REPORT,
    inspection.missing_values_per_row: inspection_sql.MISSING_VALUES_PER_ROW,
    inspection.sales_preview: inspection_sql.SALES_PREVIEW,
    inspection.grid_sizes: inspection_sql.GRID_SIZES,
    inspection.activity_spans: inspection_sql.ACTIVITY_SPANS,
    inspection.forecast_pair_coverage: inspection_sql.FORECAST_PAIR_COVERAGE,
    ingest.ingest_sales_files: ingest_sql.ACCEPTED_SALES,
    ingest.sales_file_rejects: ingest_sql.REJECTED_SALES,
    ingest.ingest_item_files: ingest_sql.ACCEPTED_ITEMS,
    panels.monthly_sales: panels_sql.MONTHLY_SALES,
    panels.shop_month_totals: panels_sql.SHOP_MONTH_TOTALS,
    panels.item_month_totals: panels_sql.ITEM_MONTH_TOTALS,
    panels.category_month_totals: panels_sql.CATEGORY_MONTH_TOTALS,
    panels.dense_panel: panels_sql.DENSE_PANEL,
    panels.last_month_panel: panels_sql.LAST_MONTH_PANEL,
    panels.pair_means: panels_sql.PAIR_MEANS,
    panels.calendar_lags: panels_sql.CALENDAR_LAGS,
    panels.lagged_month_totals: panels_sql.LAGGED_MONTH_TOTALS,
    panels.contiguous_folds: panels_sql.CONTIGUOUS_FOLDS,
    panels.time_holdout_split: panels_sql.TIME_HOLDOUT_SPLIT,
    features.group_mean_encodings: features_sql.GROUP_MEAN_ENCODINGS,
    features.past_only_encodings: features_sql.PAST_ONLY_ENCODINGS,
    features.out_of_fold_encodings: features_sql.OUT_OF_FOLD_ENCODINGS,
    features.forecast_pair_encodings: features_sql.FORECAST_PAIR_ENCODINGS,
    features.pair_encodings: features_sql.PAIR_ENCODINGS,
    features.build_train_features: features_sql.TRAIN_FEATURES,
    features.build_forecast_features: features_sql.FORECAST_FEATURES,
    features.added_encoding_features: features_sql.ADDED_ENCODINGS,
    features.standardized_features: features_sql.STANDARDIZED_FEATURES,
    features.compact_feature_vectors: features_sql.COMPACT_FEATURE_VECTORS,
    features.feature_summary: features_sql.FEATURE_SUMMARY,
    text.item_name_features: text_sql.ITEM_NAME_FEATURES,
    text.name_tokens_without_stop_words: text_sql.NAME_TOKENS_WITHOUT_STOP_WORDS,
    text.name_vocabulary: text_sql.NAME_VOCABULARY,
    text.raw_name_tfidf: text_sql.RAW_NAME_TFIDF,
    text.item_term_vectors: text_sql.ITEM_TERM_VECTORS,
    text.item_term_columns: text_sql.ITEM_TERM_COLUMNS,
    text.text_feature_table: text_sql.TEXT_FEATURE_TABLE,
    maintenance.monthly_sales_upsert: maintenance_sql.MERGED_MONTHLY_SALES,
    maintenance.catalog_upsert: maintenance_sql.MERGED_CATALOG,
    maintenance.append_month_features: maintenance_sql.MONTH_FEATURES,
    backfill.late_sales_lag_backfill: maintenance_sql.REPAIRED_ROWS,
    sales.stream_monthly_sales: panels_sql.MONTHLY_SALES,
    sales.stream_pair_lags: results_sql.PAIR_LAGS,
    sales.stream_forecast_error: results_sql.FORECAST_ERROR,
    sales.stream_sales_file_ingest: results_sql.LOAD_LOG,
    late_reports.stream_late_sales_upsert: results_sql.LATEST_REPORTS,
    late_reports.stream_late_arrivals: results_sql.LATE_ARRIVALS,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future per job under test. Jobs run concurrently, as each leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def run_job(job):
        return job(spark, tables).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(tables, results, job):
    assert_same_rows(results[job].result(), run_sql(SQL_BY_JOB[job], tables))
