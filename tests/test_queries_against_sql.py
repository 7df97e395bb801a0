"""Test that every query expressible in SQL matches its DuckDB reference in column names, types and values."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from faultline.plans import (
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    inspection,
    inspection_sql,
    modelling,
    modelling_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    ingestion.validate_csv_files: ingestion_sql.FILE_VALIDATION,
    ingestion.ingest_readings_csv: ingestion_sql.INGESTED_READINGS,
    ingestion.quarantined_export_lines: ingestion_sql.QUARANTINED_LINES,
    ingestion.clean_csv_export: ingestion_sql.CLEAN_EXPORT,
    inspection.preview_readings: inspection_sql.FIRST_READINGS,
    inspection.trouble_code_domain: inspection_sql.CODE_DOMAIN,
    inspection.fault_episodes: inspection_sql.FAULT_EPISODES,
    inspection.describe_raw_columns: inspection_sql.COLUMN_DESCRIPTIONS,
    inspection.raw_missing_counts: inspection_sql.RAW_MISSING_COUNTS,
    inspection.unparsable_values: inspection_sql.UNPARSABLE_TEXTS,
    inspection.sensor_coverage_by_car_model: inspection_sql.SENSOR_COVERAGE,
    cleaning.parse_readings: cleaning_sql.PARSED_READINGS,
    cleaning.vehicle_minute_means: cleaning_sql.MINUTE_MEANS,
    cleaning.impute_minute_means: cleaning_sql.IMPUTED_READINGS,
    cleaning.impute_with_fallback: cleaning_sql.FALLBACK_FILLS,
    cleaning.imputation_shift: cleaning_sql.IMPUTATION_SHIFT,
    cleaning.clean_readings: cleaning_sql.CLEAN_READINGS,
    cleaning.rejected_readings: cleaning_sql.REJECTED_READINGS,
    cleaning.cleaning_audit_report: cleaning_sql.MISSING_BY_STAGE,
    cleaning.cleaning_yield_by_vehicle: cleaning_sql.CLEANING_YIELD,
    cleaning.fault_code_summary: cleaning_sql.CODE_SUMMARY,
    cleaning.build_feature_table: cleaning_sql.INTERPOLATED_FEATURES,
    cleaning.dedupe_samples: cleaning_sql.DISTINCT_SAMPLES,
    cleaning.interpolate_table_order: cleaning_sql.TABLE_INTERPOLATION,
    cleaning.interpolate_per_vehicle: cleaning_sql.VEHICLE_INTERPOLATION,
    exploration.explore_feature_table: exploration_sql.FEATURE_SUMMARY,
    exploration.melt_features: exploration_sql.MELTED_FEATURES,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS,
    exploration.feature_histograms: exploration_sql.HISTOGRAMS,
    exploration.padded_histograms: exploration_sql.PADDED_HISTOGRAMS,
    exploration.normal_fit_curves: exploration_sql.NORMAL_CURVES,
    exploration.scaling_distribution_comparison: exploration_sql.SCALING_COMPARISON,
    exploration.box_stats_by_code: exploration_sql.BOX_STATS,
    exploration.iqr_outliers: exploration_sql.OUTLIERS,
    exploration.outlier_rate_by_vehicle: exploration_sql.OUTLIER_RATES,
    exploration.nonzero_column_check: exploration_sql.ZERO_CHECK,
    exploration.request_feature_drift: exploration_sql.FEATURE_DRIFT,
    preparation.prepare_training_set: preparation_sql.MODEL_INPUT,
    preparation.encode_labels: preparation_sql.ENCODED_LABELS,
    preparation.assemble_feature_vectors: preparation_sql.FEATURE_VECTORS,
    preparation.unpack_request_vectors: preparation_sql.UNPACKED_REQUESTS,
    preparation.split_exact_share: preparation_sql.EXACT_SPLIT,
    preparation.split_by_vehicle: preparation_sql.VEHICLE_SPLIT,
    preparation.split_shapes: preparation_sql.SPLIT_SUMMARY,
    preparation.fit_robust_scaler: preparation_sql.SCALER_STATISTICS,
    preparation.robust_scale_features: preparation_sql.SCALED_FEATURES,
    modelling.knn_predictions: modelling_sql.NEIGHBOUR_VOTES,
    modelling.nearest_samples: modelling_sql.NEAREST_SAMPLES,
    modelling.naive_bayes_parameters: modelling_sql.BAYES_PARAMETERS,
    modelling.naive_bayes_predictions: modelling_sql.BAYES_PREDICTIONS,
    modelling.vehicle_cross_validation: modelling_sql.FOLD_ACCURACIES,
    modelling.score_raw_readings: modelling_sql.DIAGNOSED_READINGS,
    modelling.vehicle_fault_ranking: modelling_sql.VEHICLE_RANKING,
    evaluation.model_accuracy: evaluation_sql.ACCURACY,
    evaluation.classification_report: evaluation_sql.CLASS_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_CELLS,
    evaluation.pairwise_model_comparison: evaluation_sql.PAIRED_OUTCOMES,
    streams.stream_ingest_csv: ingestion_sql.INGESTED_READINGS,
    streams.refresh_clean_table: cleaning_sql.CLEAN_READINGS,
    streams.stream_minute_means: cleaning_sql.MINUTE_MEANS,
    streams.stream_missing_rates: streams_sql.DAILY_MISSING_RATES,
    streams.stream_interpolate_per_vehicle: cleaning_sql.VEHICLE_INTERPOLATION,
    streams.stream_naive_bayes_update: streams_sql.UNSCALED_BAYES_PARAMETERS,
    streams.stream_score_naive_bayes: streams_sql.BAYES_DIAGNOSES,
    streams.stream_score_knn: streams_sql.NEIGHBOUR_DIAGNOSES,
    streams.stream_vehicle_status: streams_sql.VEHICLE_STATUS,
    streams.stream_hourly_fault_counts: streams_sql.HOURLY_COUNTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, cramped_spark, fleet_dir, awkward_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently because each mostly waits on short Spark stages."""
    environments = {
        "fleet": (spark, fleet_dir),
        "awkward": (cramped_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(tables, query):
        session, data_dir = environments[tables]
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["query"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["fleet", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[tables, query].result()
