"""Training, evaluation and batch scoring jobs for the next-day rain classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.profiling import profile_columns
from isohyet.operators.screening import accepted, quarantined
from isohyet.schema import READING_COLUMNS
from isohyet.sources.outputs import Table
from isohyet.sources.tables import read_observations, fingerprint_tables
from isohyet.weather.deliveries import to_observations, load_deliveries, read_deliveries
from isohyet.weather.directory import StationLookup
from isohyet.weather.rain_model import ModelStore, RainModel, train_and_save
from isohyet.weather.readings import (
    REGION_SERIES,
    enrich,
    read_training_history,
    write_enriched,
)
from isohyet.weather.regions import read_region_layer
from isohyet.weather.training_run import TrainingRun
from isohyet.workspace import run_concurrently, resolve_job_folder

_HISTORY_TABLES = (
    "observations",
    "station_aliases",
    "stations",
    "region_polygons",
    "region_overrides",
)


def train_rain_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the class-balanced logistic regression for next-day rain, and write its coefficients.

    Fails if the training split does not contain both classes.
    """
    job_dir = resolve_job_folder(spark, "classifier", output_dir)
    model, _ = train_and_save(read_training_history(spark, data_dir), job_dir)
    return Table(spark, f"{job_dir}/coefficients").write(model.coefficient_table())


def predict_rain_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the classifier, score the holdout set and write the ``predictions`` table."""
    job_dir = resolve_job_folder(spark, "holdout", output_dir)
    model, features_df = train_and_save(read_training_history(spark, data_dir), job_dir)
    return Table(spark, f"{job_dir}/predictions").write(
        model.predict_held_out(features_df)
    )


def rain_forecast_holdout_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain and evaluate the classifier on the full history, checkpointing each stage.

    Rerun with the same ``output_dir`` to resume from the last completed stage.
    """
    run = TrainingRun(spark, resolve_job_folder(spark, "training", output_dir))

    def run_enrichment() -> DataFrame:
        station_lookup = StationLookup.read_with_regions(spark, data_dir)
        return write_enriched(
            read_observations(spark, data_dir), station_lookup, run.folder
        )

    return run.resume(
        fingerprint_tables(spark, data_dir, _HISTORY_TABLES), run_enrichment
    )


def rain_forecast_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    layer_dir: str | None = None,
    assumed_crs: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline, from raw CSV deliveries to a trained classifier and its holdout report.

    ``csv_dir`` and ``layer_dir`` are directories of CSV files and region shapefiles to read instead
    of the ``observation_lines`` and ``region_polygons`` tables. ``assumed_crs`` is the fallback for
    shapefiles without a known projection. Malformed lines and rows with unknown stations are quarantined,
    and a column profile of the raw rows is written alongside the model and its report.
    """
    run = TrainingRun(spark, resolve_job_folder(spark, "training", output_dir))
    readings_df = to_observations(
        load_deliveries(read_deliveries(spark, data_dir, csv_dir), run.folder)
    )

    def train_and_report() -> DataFrame:
        polygons_df = (
            read_region_layer(spark, layer_dir, assumed_crs) if layer_dir else None
        )
        station_lookup = StationLookup.read_with_regions(spark, data_dir, polygons_df)
        return run.train_and_report(
            write_enriched(readings_df, station_lookup, run.folder)
        )

    def write_profile() -> None:
        Table(spark, f"{run.folder}/column_profile").write(
            profile_columns(readings_df, READING_COLUMNS)
        )

    report_df, _ = run_concurrently(spark, train_and_report, write_profile)
    return report_df


def score_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Predict next-day rain for newly delivered CSV readings with a saved model, without refitting.

    ``model_dir`` is the output directory of a previous training job. If omitted, a model is first
    trained on the observation history and saved. As with the test split, mean imputation and
    forward and backward fills are computed from the scored batch itself.
    """
    job_dir = resolve_job_folder(spark, "scoring", output_dir)
    station_lookup = StationLookup.read_with_regions(spark, data_dir)

    def load_or_train_model() -> RainModel:
        if not model_dir:
            train_and_save(
                read_training_history(spark, data_dir, station_lookup), job_dir
            )
        return ModelStore(spark, model_dir or job_dir).load()

    model, parsed_df = run_concurrently(
        spark,
        load_or_train_model,
        lambda: load_deliveries(read_deliveries(spark, data_dir, csv_dir), job_dir),
    )
    validated_df = station_lookup.for_many_passes(
        model.screen(enrich(to_observations(parsed_df), station_lookup))
    )

    def write_predictions() -> DataFrame:
        scored_df = model.score(REGION_SERIES.mean_fill(accepted(validated_df)))
        predictions_df = scored_df.selectExpr(
            "obs_id AS line_id", "station", "obs_date", "probability", "prediction"
        )
        return Table(spark, f"{job_dir}/predictions").write(predictions_df)

    predictions_df, _ = run_concurrently(
        spark,
        write_predictions,
        lambda: Table(spark, f"{job_dir}/unscored").write(quarantined(validated_df)),
    )
    return predictions_df
