"""Preprocessing of enriched readings into non-null numeric features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from isohyet.functions.recode import yes_no_flag
from isohyet.functions.sqltext import with_sql_columns
from isohyet.operators.columns import select_columns
from isohyet.operators.encoding import OneHotEncoding, encode_directions
from isohyet.operators.modes import ModeImputer
from isohyet.operators.scaling import ScalingModel
from isohyet.operators.splitting import SPLIT_COLUMN, split_by_hash, filter_train_split
from isohyet.schema import DIRECTIONS, MEASUREMENTS, MODE_IMPUTED_COLUMNS
from isohyet.weather.readings import REGION_DAY_KEYS, SPLIT_REGION_SERIES, with_season
from isohyet.workspace import run_concurrently, materialize

CATEGORY_COLUMNS = ("season", "region")
WIND_FEATURES = tuple(
    f"{name}_{component}" for name in DIRECTIONS for component in ("sin", "cos")
)
SCALAR_FEATURES = (*MEASUREMENTS, "rain_today", *WIND_FEATURES)
FEATURE_COLUMNS = (*SCALAR_FEATURES, *(f"{name}_flags" for name in CATEGORY_COLUMNS))


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state, used to apply the same transformations to new data."""

    encoding: OneHotEncoding
    scaling: ScalingModel
    modes: ModeImputer

    def transform(self, indexed: DataFrame) -> DataFrame:
        """Compute the :data:`FEATURE_COLUMNS` from readings with category codes; other columns pass through.

        Rows are transformed independently, so this also works on streams. Nulls left after mode
        imputation and any earlier mean imputation become 0, the training mean of a scaled measurement.
        Scaling after imputation is equivalent to scaling before it: the scaler is fitted on observed
        values only, and the mean or mode of scaled values equals the scaled mean or mode.
        """
        scaled = self.scaling.transform(self.modes.transform(indexed, "obs_id"))
        encoded = self.encoding.flags_from_codes(encode_directions(scaled, DIRECTIONS))
        return with_sql_columns(
            encoded, {name: f"coalesce({name}, 0)" for name in SCALAR_FEATURES}
        )


def split_and_preprocess(enriched: DataFrame) -> tuple[Preprocessor, DataFrame]:
    """Split labelled readings into train and test by ``obs_id`` hash, then apply :func:`fit_transform_splits`."""
    return fit_transform_splits(split_by_hash(enriched, "obs_id"))


def fit_transform_splits(
    split_df: DataFrame, *, look_ahead: bool = True
) -> tuple[Preprocessor, DataFrame]:
    """Fit a preprocessor on already split readings and return it with their features and 0/1 ``target``.

    Categories are fitted on both splits, so no test row has an unseen category; scaling and modes are
    fitted on the train split only. The three passes over the readings are independent and run concurrently.
    """
    spark = split_df.sparkSession
    series = SPLIT_REGION_SERIES
    train_df = filter_train_split(split_df)

    def fit_encoding_and_fills() -> list:
        daily_summary = materialize(series.summarize(split_df))
        return run_concurrently(
            spark,
            lambda: OneHotEncoding.fit(
                with_season(daily_summary), CATEGORY_COLUMNS, weight="_rows"
            ),
            lambda: series.fill_lookup(daily_summary, look_ahead=look_ahead),
        )

    (encoding, fill_lookup), scaling, mode_imputer = run_concurrently(
        spark,
        fit_encoding_and_fills,
        lambda: ScalingModel.fit(train_df, MEASUREMENTS),
        lambda: ModeImputer.fit(train_df, REGION_DAY_KEYS, MODE_IMPUTED_COLUMNS),
    )
    preprocessor = Preprocessor(encoding, scaling, mode_imputer)
    mean_imputed = series.apply_fills(
        split_df.withColumn("target", yes_no_flag("rain_tomorrow")), fill_lookup
    )
    return preprocessor, preprocessor.transform(
        encoding.with_codes(mean_imputed, "obs_id")
    )


def select_model_columns(prepared: DataFrame) -> DataFrame:
    """Select the columns needed for training and evaluation from the output of :func:`split_and_preprocess`."""
    return select_columns(
        prepared, ["obs_id", SPLIT_COLUMN, "target", *FEATURE_COLUMNS]
    )


def require_complete(prepared: DataFrame) -> None:
    """Raise ``ValueError`` if any scalar feature is null, NaN or infinite. Such values propagate to the row's sum."""
    invalid_rows = prepared.filter(
        f"NOT coalesce(abs({' + '.join(SCALAR_FEATURES)}) < double('inf'), false)"
    )
    invalid_count, example_id = invalid_rows.selectExpr(
        "count(*)", "min(obs_id)"
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rows, such as observation {example_id}, have a missing or infinite feature."
        )
