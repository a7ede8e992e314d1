"""Jobs that compute statistics for the exploratory charts, using only the train split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators import correlation
from isohyet.operators.box_plots import compute_box_plots, find_outliers
from isohyet.operators.distributions import Distributions
from isohyet.operators.histograms import compute_histograms
from isohyet.operators.scaling import ScalingModel
from isohyet.schema import MEAN_IMPUTED_COLUMNS, MEASUREMENTS
from isohyet.weather.directory import StationLookup
from isohyet.weather.readings import (
    REGION_SERIES,
    select_with_region_day,
    read_train_split,
)
from isohyet.workspace import run_concurrently


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of measurements over the rows where both are non-null."""
    return correlation.correlation_matrix(
        read_train_split(spark, data_dir), MEASUREMENTS
    )


def measurement_histograms(
    spark: SparkSession,
    data_dir: str,
    bin_count: int | None = None,
    scaled: bool = False,
) -> DataFrame:
    """Build an equal-width histogram of each measurement, standardising first if ``scaled`` is set.

    The number of bins is chosen automatically unless ``bin_count`` is given.
    """
    return compute_histograms(
        _build_train_distributions(spark, data_dir, scaled), bin_count
    )


def box_plot_stats(
    spark: SparkSession, data_dir: str, scaled: bool = False
) -> DataFrame:
    """Compute each measurement's quartiles, whiskers and outlier counts, standardising first if ``scaled`` is set."""
    return compute_box_plots(_build_train_distributions(spark, data_dir, scaled))


def box_plot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual values that lie outside the box-plot fences."""
    train_df = read_train_split(spark, data_dir)
    outliers_df = find_outliers(
        train_df,
        Distributions(train_df, MEASUREMENTS),
        keep=["obs_id", "station", "obs_date"],
    )
    return outliers_df.selectExpr(
        "obs_id",
        "column_name",
        "station",
        "obs_date",
        "value AS measured_value",
        "tail",
    )


def histogram_before_after_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measurement's histogram before and after mean imputation, using the same bins.

    All nulls in a region and day are imputed with the same value, so the count added to each bin
    can be derived from the daily summary without imputing individual rows.
    """
    train_df = read_train_split(spark, data_dir)
    observed_distributions, region_day_df = run_concurrently(
        spark,
        lambda: Distributions(train_df, MEAN_IMPUTED_COLUMNS),
        lambda: select_with_region_day(
            train_df,
            StationLookup.read_with_regions(spark, data_dir),
            MEAN_IMPUTED_COLUMNS,
        ),
    )
    bins_df = compute_histograms(
        observed_distributions,
        filled_count=REGION_SERIES.filled_frequencies(
            REGION_SERIES.summarize(region_day_df)
        ),
    )
    return bins_df.selectExpr(
        "column_name",
        "bin_no",
        "value_count AS count_before",
        "value_count + filled_count AS count_after",
    )


def _build_train_distributions(
    spark: SparkSession, data_dir: str, scaled: bool
) -> Distributions:
    train_df = read_train_split(spark, data_dir)
    return Distributions(
        (
            ScalingModel.fit(train_df, MEASUREMENTS).transform(train_df)
            if scaled
            else train_df
        ),
        MEASUREMENTS,
    )
