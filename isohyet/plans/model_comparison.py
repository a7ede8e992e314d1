"""Per-feature and per-region baseline models to compare with the global rain classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_append, col, explode, map_from_arrays

from isohyet.functions.recode import yes_no_flag
from isohyet.functions.sqltext import named, string_array_literal
from isohyet.operators.columns import rows_with
from isohyet.operators.grouped_logistic import (
    fit_balanced_per_group,
    with_group_probability,
)
from isohyet.operators.logistic import INTERCEPT
from isohyet.operators.reshaping import column_name_at, unpivot_by_position
from isohyet.operators.scaling import ScalingModel, scaling_statistics
from isohyet.operators.splitting import SPLIT_COLUMN, filter_train_split
from isohyet.schema import MEASUREMENTS
from isohyet.sources.outputs import Table
from isohyet.weather.preparation import SCALAR_FEATURES, split_and_preprocess
from isohyet.weather.rain_model import SPLIT_SIZE_AGGREGATES, CONFUSION_AGGREGATES
from isohyet.weather.readings import read_train_split, read_training_history
from isohyet.workspace import resolve_job_folder, materialize, materialize_columnar


def single_measurement_logistic_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced univariate logistic regression per measurement to rank predictors of rain.

    A univariate fit depends only on the frequency of each value in each class, so the Newton
    iterations scan pre-aggregated counts instead of individual readings.
    """
    train_df = read_train_split(spark, data_dir).withColumn(
        "target", yes_no_flag("rain_tomorrow")
    )
    stats_df = materialize(scaling_statistics(train_df, MEASUREMENTS))
    scaled_df = ScalingModel.from_statistics(stats_df).transform(train_df)
    values_df = rows_with(
        unpivot_by_position(scaled_df, MEASUREMENTS, ["target"]), "value"
    )
    counts_df = values_df.groupBy("position", "value", "target").count()
    examples_df = counts_df.select(
        column_name_at(MEASUREMENTS),
        array("value").alias("features"),
        "target",
        "count",
    )

    models_df = fit_balanced_per_group(
        examples_df, "column_name", "features", "target", copies="count"
    )
    fits_df = stats_df.join(models_df, "column_name", "left")
    return fits_df.selectExpr(
        "column_name",
        "value_count AS row_count",
        "intercept",
        "coefficients[0] AS coefficient",
    )


def rain_classifier_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate one rain classifier per region, for comparison with the global model.

    Uses the global model's features without the one-hot region columns. If a region's training rows
    are missing a class, no model is fitted for it and its four confusion matrix counts are null.
    """
    preprocessor, preprocessed_df = split_and_preprocess(
        read_training_history(spark, data_dir)
    )
    features_expr = (
        f"concat(array({', '.join(SCALAR_FEATURES)}), season_flags) AS features"
    )
    examples_df = rows_with(preprocessed_df, "region").selectExpr(
        "obs_id", "region", SPLIT_COLUMN, "target", features_expr
    )
    examples_df = materialize_columnar(examples_df, partition_by=[SPLIT_COLUMN])
    models_df = fit_balanced_per_group(
        filter_train_split(examples_df), "region", "features", "target"
    )

    seasons_df = preprocessor.encoding.table.filter(
        "source_column = 'season' AND flag_position >= 0"
    )
    feature_names = [
        *SCALAR_FEATURES,
        *(row.feature_name for row in seasons_df.orderBy("flag_position").collect()),
        INTERCEPT,
    ]
    coefficient_map = map_from_arrays(
        string_array_literal(feature_names),
        array_append("coefficients", col("intercept")),
    )
    output_table = Table(
        spark,
        f"{resolve_job_folder(spark, 'regional-classifiers', output_dir)}/region_coefficients",
    )
    output_table.write(
        models_df.select(
            "region", explode(coefficient_map).alias("feature_name", "coefficient")
        )
    )

    scored_df = with_group_probability(
        examples_df, "region", "features", models_df, "obs_id"
    )
    return scored_df.groupBy("region").agg(
        *named(SPLIT_SIZE_AGGREGATES | CONFUSION_AGGREGATES)
    )
