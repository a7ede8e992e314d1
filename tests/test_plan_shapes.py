"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from isohyet.operators.modes import ValueCounts
from isohyet.operators.profiling import null_counts
from isohyet.operators.scaling import scaling_statistics
from isohyet.plans import climate, features, imputation, profiling, stations
from isohyet.schema import MEASUREMENTS
from isohyet.sources.tables import read_observations
from tests.support.frames import get_physical_plan, session_settings


def count_plan_operators(df, operator_name):
    return len(
        re.findall(rf"^\(\d+\) {operator_name}", get_physical_plan(df), re.MULTILINE)
    )


@pytest.mark.parametrize(
    "job",
    [
        stations.geocode_observations,
        features.split_exact_size,
        features.standard_scale,
        imputation.impute_group_mode,
        imputation.impute_group_mean_fill,
    ],
)
def test_observations_are_not_shuffled_when_lookups_are_small(spark, small_dir, job):
    result_df = job(spark, small_dir)
    assert (
        count_plan_operators(result_df, "Scan parquet"),
        count_plan_operators(result_df, "Exchange"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "job",
    [
        imputation.impute_group_mode,
        imputation.impute_group_mean_fill,
        imputation.forward_fill_by_region,
    ],
)
def test_imputation_shuffles_by_station_once_when_station_lookup_is_large(
    spark, small_dir, job
):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(50)
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    previous_plans = get_recent_plans()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job(spark, small_dir).write.format("noop").mode("append").save()
    job_plans = [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id not in previous_plans
    ]
    (station_shuffle_plan,) = [
        plan
        for plan in job_plans
        if "observations.parquet" in plan and "hashpartitioning(raw_station" in plan
    ]
    assert "latitude" not in station_shuffle_plan


@pytest.mark.parametrize(
    "operator",
    [
        null_counts,
        scaling_statistics,
        lambda df, columns: ValueCounts.of(df, ["station"], columns).table,
    ],
)
def test_scan_and_shuffle_counts_are_independent_of_column_count(
    spark, small_dir, operator
):
    observations_df = read_observations(spark, small_dir)
    for columns in (MEASUREMENTS[:2], MEASUREMENTS):
        result_df = operator(observations_df, columns)
        assert (
            count_plan_operators(result_df, "Scan parquet"),
            count_plan_operators(result_df, "Exchange"),
        ) == (1, 1)


def test_report_prunes_columns_and_pushes_down_filter(spark, small_dir):
    plan = get_physical_plan(climate.rain_rate_by_region_season(spark, small_dir))
    assert (
        "ReadSchema: struct<obs_date:date,station:string,rain_tomorrow:string>" in plan
    )
    assert "PushedFilters: [In(rain_tomorrow, [No,Yes])" in plan


def test_null_filter_is_pushed_down(spark, small_dir):
    assert "PushedFilters: [IsNull(wind_gust_dir)]" in get_physical_plan(
        profiling.rows_missing_gust_direction(spark, small_dir)
    )


def test_head_rows_pushes_down_id_upper_bound(spark, small_dir):
    assert "LessThanOrEqual(obs_id," in get_physical_plan(
        profiling.head_rows(spark, small_dir)
    )
