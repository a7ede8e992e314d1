"""Compare every batch job that can be expressed in SQL with its reference query."""

from functools import partial

import pytest

from isohyet.plans import (
    climate,
    climate_sql,
    deliveries,
    deliveries_sql,
    distributions,
    distributions_sql,
    enrichment,
    enrichment_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    imputation,
    imputation_sql,
    layers,
    layers_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    regions,
    regions_sql,
    stations,
    stations_sql,
)
from isohyet.workspace import run_concurrently
from tests.support.comparison import assert_matches_sql
from tests.support.frames import get_physical_plan

REFERENCE_SQL_BY_JOB = {
    deliveries.ingest_observation_csv: deliveries_sql.TYPED_READINGS,
    deliveries.infer_csv_schema: deliveries_sql.INFERRED_TYPES,
    deliveries.csv_rejected_lines: deliveries_sql.REJECTED_LINES,
    deliveries.parse_observation_dates: deliveries_sql.PARSED_DATES,
    layers.align_polygon_crs: layers_sql.REPROJECTED_CATCHMENTS,
    layers.polygon_boundary_edges: layers_sql.BOUNDARY_EDGES,
    layers.spatial_join_within: layers_sql.STATIONS_IN_REGIONS,
    layers.spatial_join_catchments: layers_sql.STATIONS_IN_CATCHMENTS,
    stations.station_lookup_table: stations_sql.LOOKUP_TABLE,
    stations.geocode_observations: stations_sql.GEOCODED_READINGS,
    stations.unknown_station_names: stations_sql.UNKNOWN_NAMES,
    stations.distinct_station_names: stations_sql.NAMES_BY_FIRST_APPEARANCE,
    stations.station_name_counts: stations_sql.NAME_COUNTS,
    stations.station_category_codes: stations_sql.CATEGORY_CODES,
    stations.observed_station_points: stations_sql.OBSERVED_POINTS,
    stations.station_missingness: stations_sql.MISSINGNESS,
    stations.station_day_collisions: stations_sql.STATION_DAY_DUPLICATES,
    regions.assign_station_regions: regions_sql.STATION_REGIONS,
    regions.region_assignment_audit: regions_sql.ASSIGNMENT_FINDINGS,
    regions.region_map_layer: regions_sql.MAP_POINTS,
    regions.region_legend: regions_sql.LEGEND,
    enrichment.enrich_observations: enrichment_sql.ENRICHED_READINGS,
    enrichment.columns_with_nulls: enrichment_sql.COLUMNS_WITH_NULLS,
    enrichment.month_and_season: enrichment_sql.MONTHS_AND_SEASONS,
    enrichment.sort_by_region_date: enrichment_sql.REGION_DATE_POSITIONS,
    enrichment.observation_funnel: enrichment_sql.FUNNEL,
    profiling.profile_observations: profiling_sql.COLUMN_PROFILE,
    profiling.head_rows: profiling_sql.FIRST_ROWS,
    profiling.rows_missing_gust_direction: profiling_sql.READINGS_WITHOUT_GUST_DIRECTION,
    profiling.duplicate_row_count: profiling_sql.DUPLICATE_COUNTS,
    profiling.target_value_counts: profiling_sql.TARGET_FREQUENCIES,
    profiling.train_null_percent: profiling_sql.TRAIN_NULL_FRACTIONS,
    quality.invalid_value_counts: quality_sql.INVALID_VALUES,
    quality.target_consistency: quality_sql.TARGET_CONFLICTS,
    quality.station_alias_suggestions: quality_sql.ALIAS_SUGGESTIONS,
    distributions.correlation_matrix: distributions_sql.CORRELATIONS,
    distributions.measurement_histograms: distributions_sql.HISTOGRAMS,
    distributions.box_plot_stats: distributions_sql.BOX_PLOTS,
    distributions.box_plot_outliers: distributions_sql.OUTLIERS,
    distributions.histogram_before_after_imputation: distributions_sql.HISTOGRAMS_BEFORE_AFTER_IMPUTATION,
    climate.rain_rate_by_region_season: climate_sql.RAIN_RATES_BY_REGION_SEASON,
    climate.rain_rate_by_catchment: climate_sql.RAIN_RATES_BY_CATCHMENT,
    climate.describe_by_region_season: climate_sql.STATISTICS_BY_REGION_SEASON,
    features.feature_label_split: features_sql.PREDICTORS_AND_TARGET,
    features.split_by_key: features_sql.SPLIT_ASSIGNMENTS,
    features.balanced_class_weights: features_sql.CLASS_WEIGHTS,
    features.scaler_statistics: features_sql.SCALING_STATISTICS,
    features.standard_scale: features_sql.SCALED_MEASUREMENTS,
    features.wind_cyclic_encode: features_sql.WIND_ANGLES,
    features.one_hot_drop_first: features_sql.ONE_HOT_FLAGS,
    features.one_hot_feature_names: features_sql.FLAG_NAMES,
    features.prepare_model_features: features_sql.MODEL_FEATURES,
    imputation.region_day_modes: imputation_sql.REGION_DAY_MODES,
    imputation.global_modes: imputation_sql.OVERALL_MODES,
    imputation.impute_group_mode: imputation_sql.MODE_IMPUTED_READINGS,
    imputation.region_day_mean_per_row: imputation_sql.DAY_MEANS,
    imputation.forward_fill_by_region: imputation_sql.FORWARD_FILLED,
    imputation.backward_fill_by_region: imputation_sql.BACKWARD_FILLED,
    imputation.impute_group_mean_fill: imputation_sql.MEAN_IMPUTED_READINGS,
    imputation.impute_without_lookahead: imputation_sql.IMPUTED_WITHOUT_LOOKAHEAD,
    imputation.imputation_tier_counts: imputation_sql.TIER_COUNTS,
    imputation.mode_imputation_value_counts: imputation_sql.MODE_IMPUTATION_VALUE_COUNTS,
    forecasts.forecast_accuracy: forecasts_sql.ACCURACY,
    forecasts.forecast_confusion_matrix: forecasts_sql.CONFUSION_MATRICES,
    forecasts.forecast_classification_report: forecasts_sql.CLASSIFICATION_REPORTS,
    forecasts.forecast_skill_by_region_season: forecasts_sql.SKILL_BY_REGION_SEASON,
}

# Together, these jobs cover every operator that has a separate code path for large tables.
SIZE_DEPENDENT_JOBS = [
    layers.spatial_join_catchments,
    stations.station_category_codes,
    stations.station_day_collisions,
    climate.describe_by_region_season,
    distributions.measurement_histograms,
    imputation.backward_fill_by_region,
    features.prepare_model_features,
]


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_sql_on_typical_edge_case_and_empty_tables(
    spark, job, data_dir, awkward_dir, empty_dir
):
    def check_job(input_dir):
        result_df = job(spark, input_dir)
        assert_matches_sql(result_df, input_dir, REFERENCE_SQL_BY_JOB[job])
        plan = get_physical_plan(result_df)
        assert not [
            operator
            for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
            if operator in plan
        ]

    run_concurrently(
        spark,
        *(
            partial(check_job, input_dir)
            for input_dir in (data_dir, awkward_dir, empty_dir)
        )
    )


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_on_large_table_code_paths(
    spark, job, awkward_dir, as_if_large
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, REFERENCE_SQL_BY_JOB[job])
