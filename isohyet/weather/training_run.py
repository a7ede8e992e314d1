"""Training and evaluation stages for the rain classifier, all persisted under one output folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from isohyet.functions.sqltext import named
from isohyet.operators import metrics
from isohyet.operators.screening import accepted
from isohyet.operators.splitting import SPLIT_COLUMN
from isohyet.schema import CLASSES
from isohyet.sources.outputs import Output, Table
from isohyet.weather.preparation import (
    Preprocessor,
    select_model_columns,
    split_and_preprocess,
    require_complete,
)
from isohyet.weather.rain_model import ModelStore, RainModel
from isohyet.weather.readings import get_enriched_table
from isohyet.workspace import run_concurrently, materialize


class TrainingRun:
    """A resumable training run that commits the enriched data, features, model and report in order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.enriched = get_enriched_table(spark, folder)
        self.features = Table(spark, f"{folder}/features")
        self.models = ModelStore(spark, folder)
        self.accuracy = Table(spark, f"{folder}/accuracy")
        self.confusion_matrix = Table(spark, f"{folder}/confusion_matrix")
        self.report = Table(spark, f"{folder}/class_report")

    def resume(
        self, input_digest: str, write_enriched: Callable[[], DataFrame]
    ) -> DataFrame:
        """Run any uncommitted stages and return the report.

        ``input_digest`` is a digest of the input files. If they have changed since the run started,
        the committed stages are stale and a ``ValueError`` is raised.
        """
        digest_output = Output(self.spark, f"{self.folder}/inputs")
        digest_dir = digest_output.commit(
            lambda folder: digest_output.files.write_json(
                f"{folder}/digest.json", input_digest
            ),
            version=0,
        )
        if digest_output.files.read_json(f"{digest_dir}/digest.json") != input_digest:
            raise ValueError(
                f"The run in {self.folder} began on other data. Use a new folder to train on this."
            )

        if all(
            table.versions()
            for table in (self.accuracy, self.confusion_matrix, self.report)
        ):
            return self.report.latest()
        if not self.features.versions():
            enriched_df = (
                accepted(self.enriched.latest())
                if self.enriched.versions()
                else write_enriched()
            )
            return self.train_and_report(enriched_df)
        features_df = self.features.latest()
        if self.models.has_model():
            return self.write_report(self.models.load(), features_df)
        return self.write_report(
            self.write_model(self.models.load_preparation(), features_df), features_df
        )

    def train_and_report(self, enriched_df: DataFrame) -> DataFrame:
        """Run every stage after enrichment and return the report."""
        preprocessor, features_df = self.write_features(enriched_df)
        return self.write_report(
            self.write_model(preprocessor, features_df), features_df
        )

    def write_features(self, enriched_df: DataFrame) -> tuple[Preprocessor, DataFrame]:
        """Fit and save the preprocessor, then write the features for the train and test splits."""
        preprocessor, preprocessed_df = split_and_preprocess(enriched_df)
        self.models.save_preparation(preprocessor)
        return preprocessor, self.features.write(
            select_model_columns(preprocessed_df),
            partition_by=[SPLIT_COLUMN],
            audit=require_complete,
        )

    def write_model(
        self, preprocessor: Preprocessor, features_df: DataFrame
    ) -> RainModel:
        """Train the classifier and save it alongside its preprocessor."""
        model = RainModel.train(preprocessor, features_df)
        self.models.save_classifier(model.classifier)
        return model

    def write_report(self, model: RainModel, features_df: DataFrame) -> DataFrame:
        """Write the test split's accuracy, confusion matrix and classification report, and return the report."""
        confusion_df = metrics.confusion_counts(
            model.predict_held_out(features_df), "actual", "prediction"
        )
        confusion_df = materialize(metrics.add_missing_classes(confusion_df, CLASSES))
        *_, report_df = run_concurrently(
            self.spark,
            lambda: self.accuracy.write(metrics.accuracy(confusion_df)),
            lambda: self.confusion_matrix.write(metrics.confusion_matrix(confusion_df)),
            lambda: self.report.write(_build_report_with_predictions(confusion_df)),
        )
        return report_df


def _build_report_with_predictions(confusion_df: DataFrame) -> DataFrame:
    """Build the classification report, with each entry's support broken down by predicted class."""
    count_exprs = {
        f"predicted_{label.lower()}": f"sum(if(predicted = '{label}', pair_count, 0))"
        for label in CLASSES
    }
    predicted_counts_df = confusion_df.rollup("actual").agg(*named(count_exprs))
    report_df = metrics.classification_report(confusion_df).join(
        predicted_counts_df, expr("class_name <=> actual")
    )
    return report_df.selectExpr(
        "coalesce(class_name, entry) AS entry", "support", *count_exprs, *metrics.SCORES
    )
