"""Jobs for the individual feature preparation steps and for the end-to-end pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.columns import (
    drop_columns,
    rename_columns,
    rows_with,
    select_columns,
)
from isohyet.operators.encoding import OneHotEncoding, encode_directions
from isohyet.operators.logistic import class_weights
from isohyet.operators.scaling import ScalingModel, scaling_statistics
from isohyet.operators.splitting import (
    SEED,
    SPLIT_COLUMN,
    TEST_FRACTION,
    split_by_hash,
    split_exactly,
    filter_train_split,
)
from isohyet.schema import DIRECTIONS, MEASUREMENTS
from isohyet.sources.outputs import Table
from isohyet.sources.tables import read_observations
from isohyet.weather.directory import StationLookup
from isohyet.weather.preparation import CATEGORY_COLUMNS
from isohyet.weather.readings import (
    IS_LABELLED,
    enrich_labelled,
    read_train_split,
    read_training_history,
    encode_rain_today,
    aggregate_seasonal_totals,
    split_labelled,
)
from isohyet.weather.training_run import TrainingRun
from isohyet.workspace import resolve_job_folder

logger = logging.getLogger(__name__)


def feature_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictors and a ``target`` column in one DataFrame, dropping readings with a null target."""
    labelled_df = encode_rain_today(
        rows_with(read_observations(spark, data_dir), "rain_tomorrow")
    )
    return _with_target(drop_columns(labelled_df, ["obs_date", "station"]))


def split_by_key(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled readings by key hash (about 80/20 by default), so assignments are stable as the table grows."""
    split_df = split_by_hash(
        read_observations(spark, data_dir).filter(IS_LABELLED),
        "obs_id",
        test_share,
        seed,
    )
    return _with_target(split_df).select("obs_id", SPLIT_COLUMN, "target")


def split_exact_size(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split the labelled readings into train and test, with an exact test size (20% by default)."""
    split_df = split_exactly(
        read_observations(spark, data_dir).filter(IS_LABELLED),
        "obs_id",
        test_share,
        seed,
    )
    return _with_target(split_df).select("obs_id", SPLIT_COLUMN, "target")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that compensate for class imbalance in the train split."""
    return class_weights(_with_target(read_train_split(spark, data_dir)), "target")


def scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the measurements' scaling statistics on the train split and save them for use on new data."""
    table = Table(spark, f"{resolve_job_folder(spark, 'scaling', output_dir)}/scaling")
    return table.write(
        scaling_statistics(read_train_split(spark, data_dir), MEASUREMENTS)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the measurements in both splits with the train mean and standard deviation, preserving nulls."""
    split_df = select_columns(
        split_labelled(read_observations(spark, data_dir)),
        ["obs_id", SPLIT_COLUMN, *MEASUREMENTS],
    )
    return ScalingModel.fit(filter_train_split(split_df), MEASUREMENTS).transform(
        split_df
    )


def wind_cyclic_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the three wind direction columns as degrees, sine and cosine."""
    directions_df = select_columns(
        read_observations(spark, data_dir), ["obs_id", *DIRECTIONS]
    )
    return encode_directions(directions_df, DIRECTIONS, with_degrees=True)


def one_hot_drop_first(
    spark: SparkSession, data_dir: str, as_columns: bool = False
) -> DataFrame:
    """One-hot encode season and region, dropping the first category; return arrays unless ``as_columns`` is set."""
    readings_df = read_observations(spark, data_dir)
    station_lookup = StationLookup.read_with_regions(spark, data_dir)
    categories_df = enrich_labelled(readings_df, station_lookup).select(
        "obs_id", *CATEGORY_COLUMNS
    )
    encoding = OneHotEncoding.fit(
        aggregate_seasonal_totals(readings_df, station_lookup), CATEGORY_COLUMNS
    )
    encode = encoding.with_flag_columns if as_columns else encoding.with_flag_arrays
    return encode(categories_df, "obs_id").drop(*CATEGORY_COLUMNS)


def one_hot_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the season and region categories with their one-hot feature names, warning about name collisions."""
    totals_df = aggregate_seasonal_totals(
        read_observations(spark, data_dir),
        StationLookup.read_with_regions(spark, data_dir),
    )
    encoding = OneHotEncoding.fit(totals_df, CATEGORY_COLUMNS, weight="readings")
    for (colliding_names,) in encoding.colliding_flags().toLocalIterator():
        logger.warning(
            "These flags cannot all be columns, as their names collide: %s",
            colliding_names,
        )
    return encoding.table


def prepare_model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build null-free train and test features by encoding, splitting, scaling and imputing the enriched readings.

    Writes the ``features`` table, partitioned by split, and saves the fitted preprocessor for reuse.
    """
    run = TrainingRun(spark, resolve_job_folder(spark, "features", output_dir))
    _, features_df = run.write_features(read_training_history(spark, data_dir))
    return features_df


def _with_target(readings_df: DataFrame) -> DataFrame:
    return rename_columns(readings_df, {"rain_tomorrow": "target"})
