"""Jobs that impute nulls by region: modes for categorical columns, means and forward/backward fill for measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.modes import ModeImputer, ValueCounts
from isohyet.operators.splitting import SPLIT_COLUMN, filter_train_split
from isohyet.schema import MEAN_IMPUTED_COLUMNS, MODE_IMPUTED_COLUMNS
from isohyet.sources.outputs import Table
from isohyet.sources.tables import read_observations
from isohyet.weather.directory import StationLookup
from isohyet.weather.readings import (
    REGION_DAY_KEYS,
    REGION_SERIES,
    SPLIT_REGION_SERIES,
    select_with_region_day,
    read_train_split,
    encode_rain_today,
    split_labelled,
)
from isohyet.workspace import resolve_job_folder


def region_day_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save the train split's modes of wind direction, rain flag and cloud cover per region and day."""
    table = Table(
        spark, f"{resolve_job_folder(spark, 'modes', output_dir)}/region_day_modes"
    )
    return table.write(
        _train_value_counts(spark, data_dir).group_modes().drop("gap_counts")
    )


def global_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train split's global modes before and after imputation by region and day."""
    value_counts = _train_value_counts(spark, data_dir).materialized()
    return value_counts.overall_modes(value_counts.group_modes())


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categorical nulls in both splits with the train mode per region and day, falling back to the global mode."""
    labelled_df = encode_rain_today(split_labelled(read_observations(spark, data_dir)))
    region_day_df = _placed(
        labelled_df, data_dir, [SPLIT_COLUMN, *MODE_IMPUTED_COLUMNS]
    )
    return (
        ModeImputer.fit(
            filter_train_split(region_day_df), REGION_DAY_KEYS, MODE_IMPUTED_COLUMNS
        )
        .transform(region_day_df, "obs_id")
        .drop(*REGION_DAY_KEYS)
    )


def region_day_mean_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement means for each reading's region and day."""
    region_day_df = _placed(
        read_observations(spark, data_dir), data_dir, MEAN_IMPUTED_COLUMNS
    )
    return REGION_SERIES.with_day_means(region_day_df).select(
        "obs_id", *REGION_DAY_KEYS, *(f"{name}_mean" for name in MEAN_IMPUTED_COLUMNS)
    )


def forward_fill_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each measurement with the last non-null value in the same region."""
    region_day_df = _placed(
        read_observations(spark, data_dir), data_dir, MEAN_IMPUTED_COLUMNS
    )
    return REGION_SERIES.forward_fill(region_day_df).drop("obs_date")


def backward_fill_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill each measurement with the next non-null value in the same region."""
    region_day_df = _placed(
        read_observations(spark, data_dir), data_dir, MEAN_IMPUTED_COLUMNS
    )
    return REGION_SERIES.backward_fill(region_day_df).drop("obs_date")


def impute_group_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measurements within each split using the region's daily mean, then forward fill, then backward fill."""
    labelled_df = split_labelled(read_observations(spark, data_dir))
    region_day_df = _placed(
        labelled_df, data_dir, [SPLIT_COLUMN, *MEAN_IMPUTED_COLUMNS]
    )
    return SPLIT_REGION_SERIES.mean_fill(region_day_df).drop(*REGION_DAY_KEYS)


def impute_without_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the full history using the region's daily mean, then forward fill only, to avoid leaking future data."""
    region_day_df = _placed(
        read_observations(spark, data_dir), data_dir, MEAN_IMPUTED_COLUMNS
    )
    return REGION_SERIES.mean_fill(region_day_df, look_ahead=False).drop(
        *REGION_DAY_KEYS
    )


def imputation_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values filled by each imputation tier and the remaining nulls, per split, region and measurement."""
    labelled_df = split_labelled(read_observations(spark, data_dir))
    region_day_df = _placed(
        labelled_df, data_dir, [SPLIT_COLUMN, *MEAN_IMPUTED_COLUMNS], reused=False
    )
    return SPLIT_REGION_SERIES.tier_counts(SPLIT_REGION_SERIES.summarize(region_day_df))


def mode_imputation_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare value counts before and after mode imputation, showing how many values each step imputed.

    The imputer is fitted on and applied to counts per region and day, so the readings are scanned only once.
    """
    labelled_df = encode_rain_today(split_labelled(read_observations(spark, data_dir)))
    region_day_df = _placed(
        labelled_df, data_dir, [SPLIT_COLUMN, *MODE_IMPUTED_COLUMNS], reused=False
    )
    value_counts = ValueCounts.of(
        region_day_df, [SPLIT_COLUMN, *REGION_DAY_KEYS], MODE_IMPUTED_COLUMNS
    ).materialized()
    imputer = ModeImputer.from_counts(
        ValueCounts(
            filter_train_split(value_counts.table),
            REGION_DAY_KEYS,
            MODE_IMPUTED_COLUMNS,
        )
    )
    return imputer.value_changes(value_counts, by=[SPLIT_COLUMN])


def _train_value_counts(spark: SparkSession, data_dir: str) -> ValueCounts:
    train_df = encode_rain_today(read_train_split(spark, data_dir))
    return ValueCounts.of(
        _placed(train_df, data_dir, MODE_IMPUTED_COLUMNS, reused=False),
        REGION_DAY_KEYS,
        MODE_IMPUTED_COLUMNS,
    )


def _placed(
    readings_df: DataFrame,
    data_dir: str,
    columns: Sequence[str],
    *,
    reused: bool = True,
) -> DataFrame:
    """Select ``columns`` along with each reading's id, region and date.

    ``reused`` defaults to True because imputation reads its input twice: once to fit and once to transform.
    """
    station_lookup = StationLookup.read_with_regions(readings_df.sparkSession, data_dir)
    return select_with_region_day(readings_df, station_lookup, columns, reused=reused)
