"""Training, scoring and persistence of the next-day rain classifier and its preprocessor."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, greatest, lit, nanvl

from isohyet.operators.encoding import OneHotEncoding
from isohyet.operators.logistic import LogisticModel, fit_balanced
from isohyet.operators.modes import ModeImputer
from isohyet.operators.scaling import ScalingModel
from isohyet.operators.screening import screen
from isohyet.operators.splitting import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    filter_test_split,
    filter_train_split,
)
from isohyet.schema import MEASUREMENTS
from isohyet.sources.outputs import Output
from isohyet.weather.preparation import (
    CATEGORY_COLUMNS,
    SCALAR_FEATURES,
    Preprocessor,
    select_model_columns,
    split_and_preprocess,
)
from isohyet.weather.readings import REGION_DAY_KEYS, station_rejection_rules
from isohyet.workspace import materialize_columnar

# Rain is predicted when its probability exceeds this threshold.
RAIN_THRESHOLD = 0.5

# Aggregates over scored rows of both splits. The confusion matrix counts are null if no row has a probability.
SPLIT_SIZE_AGGREGATES = {
    "train_rows": f"count_if({SPLIT_COLUMN} = '{TRAIN}')",
    "test_rows": f"count_if({SPLIT_COLUMN} = '{TEST}')",
}
_TEST_COUNT_TEMPLATE = (
    f"if(count(probability) > 0, count_if({SPLIT_COLUMN} = '{TEST}' AND {{}}), NULL)"
)
_PREDICTS_RAIN = f"probability > {RAIN_THRESHOLD}D"
CONFUSION_AGGREGATES = {
    "true_yes": _TEST_COUNT_TEMPLATE.format(f"target = 1 AND {_PREDICTS_RAIN}"),
    "false_yes": _TEST_COUNT_TEMPLATE.format(f"target = 0 AND {_PREDICTS_RAIN}"),
    "true_no": _TEST_COUNT_TEMPLATE.format(f"target = 0 AND NOT {_PREDICTS_RAIN}"),
    "false_no": _TEST_COUNT_TEMPLATE.format(f"target = 1 AND NOT {_PREDICTS_RAIN}"),
}

# Larger values are treated as infinite: their sums overflow, and mean imputation would propagate that to other rows.
_MAX_MEASUREMENT = 1e150


@dataclass(frozen=True)
class RainModel:
    """A fitted preprocessor and the classifier trained on its features."""

    preparation: Preprocessor
    classifier: LogisticModel

    @classmethod
    def train(cls, preprocessor: Preprocessor, features: DataFrame) -> RainModel:
        """Fit the class-balanced classifier on the train split of a materialized feature table."""
        one_hot_sizes = {
            f"{name}_flags": size
            for name, size in preprocessor.encoding.flag_counts.items()
        }
        return cls(
            preprocessor,
            fit_balanced(
                filter_train_split(features), SCALAR_FEATURES, "target", one_hot_sizes
            ),
        )

    def coefficient_table(self) -> DataFrame:
        """Return ``(feature_name, flag_position, coefficient)``; only one-hot season and region features have a position."""
        one_hot_features = self.preparation.encoding.table.withColumn(
            "feature", concat("source_column", lit("_flags"))
        )
        coefficients = self.classifier.terms(one_hot_features.sparkSession).join(
            one_hot_features, ["feature", "flag_position"], "left"
        )
        return coefficients.selectExpr(
            "coalesce(feature_name, feature) AS feature_name",
            "flag_position",
            "coefficient",
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the rain ``probability`` and Yes/No ``prediction``; both are null if the score is null or NaN."""
        scored = features.withColumn(
            "probability", nanvl(self.classifier.probability(), lit(None))
        )
        prediction_expr = (
            f"CASE {_PREDICTS_RAIN} WHEN true THEN 'Yes' WHEN false THEN 'No' END"
        )
        return scored.selectExpr("*", f"{prediction_expr} AS prediction")

    def predict_held_out(self, features: DataFrame) -> DataFrame:
        """Return ``(obs_id, actual, probability, prediction)`` for the test split of a feature table."""
        scored = self.predict(filter_test_split(features))
        return scored.selectExpr(
            "obs_id",
            "if(target = 1, 'Yes', 'No') AS actual",
            "probability",
            "prediction",
        )

    def screen(self, enriched: DataFrame) -> DataFrame:
        """Quarantine readings with an unknown station, an unseen season or region, or an infinite measurement."""
        encoding = self.preparation.encoding
        has_overflow = greatest(*map(F.abs, MEASUREMENTS)) > _MAX_MEASUREMENT
        rejection_rules = {
            **station_rejection_rules(),
            "unseen_category": encoding.is_unseen(),
            "infinite_measurement": has_overflow,
        }
        return screen(encoding.with_codes(enriched, "obs_id"), rejection_rules)

    def score(self, validated: DataFrame) -> DataFrame:
        """Preprocess the output of :meth:`screen` and run :meth:`predict`. Also works on streams."""
        return self.predict(self.preparation.transform(validated))


class ModelStore:
    """Versioned storage for the preprocessor and classifier in a job's output folder.

    Each classifier records the preprocessor version it was trained with, so it is never loaded
    with the preprocessor of a later, incomplete run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._preparations = Output(spark, f"{folder}/preparation")
        self._classifiers = Output(spark, f"{folder}/classifier")

    def has_model(self) -> bool:
        """Return whether a classifier has been saved."""
        return bool(self._classifiers.versions())

    def save(self, model: RainModel) -> None:
        """Save the model's preprocessor and classifier."""
        self.save_preparation(model.preparation)
        self.save_classifier(model.classifier)

    def load(self) -> RainModel:
        """Load the latest classifier and the preprocessor it was trained with."""
        payload = self._classifiers.files.read_json(
            f"{self._classifiers.latest_folder()}/model.json"
        )
        return RainModel(
            self.load_preparation(payload["preparation_version"]),
            LogisticModel(**payload["model"]),
        )

    def save_preparation(self, preprocessor: Preprocessor) -> None:
        """Save categories and region-day modes as Parquet, since they grow with the data, and the rest as JSON."""
        state = {
            "scaling": preprocessor.scaling.moments,
            "overall_modes": preprocessor.modes.overall,
        }

        def write_artifacts(folder: str) -> None:
            preprocessor.encoding.table.write.parquet(f"{folder}/categories")
            preprocessor.modes.group_modes().write.parquet(f"{folder}/group_modes")
            self._preparations.files.write_json(f"{folder}/state.json", state)

        self._preparations.commit(write_artifacts)

    def load_preparation(self, version: int | None = None) -> Preprocessor:
        """Load a saved preprocessor, defaulting to the latest version."""
        store = self._preparations
        folder = store.latest_folder() if version is None else store.versions()[version]
        state = store.files.read_json(f"{folder}/state.json")
        group_modes = store.spark.read.parquet(f"{folder}/group_modes")
        mode_imputer = ModeImputer.from_tables(
            group_modes, REGION_DAY_KEYS, state["overall_modes"]
        )
        encoding = OneHotEncoding(
            store.spark.read.parquet(f"{folder}/categories"), CATEGORY_COLUMNS
        )
        return Preprocessor(encoding, ScalingModel(state["scaling"]), mode_imputer)

    def save_classifier(self, classifier: LogisticModel) -> None:
        """Save a classifier and its feature names, linked to the latest saved preprocessor version."""
        payload = {
            "preparation_version": max(self._preparations.versions()),
            "model": asdict(classifier),
        }
        self._classifiers.commit(
            lambda folder: self._classifiers.files.write_json(
                f"{folder}/model.json", payload
            )
        )


def train_and_save(enriched: DataFrame, folder: str) -> tuple[RainModel, DataFrame]:
    """Fit and save a preprocessor and classifier on labelled readings; return the model and both splits' features."""
    preprocessor, prepared = split_and_preprocess(enriched)
    features = materialize_columnar(
        select_model_columns(prepared), partition_by=[SPLIT_COLUMN]
    )
    model = RainModel.train(preprocessor, features)
    ModelStore(enriched.sparkSession, folder).save(model)
    return model, features
