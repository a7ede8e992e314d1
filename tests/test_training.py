"""Test the rain classifier's training and scoring jobs against an exactly solved reference model."""

import math
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from isohyet.operators.screening import quarantined
from isohyet.plans import deliveries_sql, evaluation, features_sql, training
from isohyet.plans.common_sql import READINGS_WITH_REGION
from isohyet.plans.features import prepare_model_features
from isohyet.schema import MEASUREMENTS
from isohyet.sources.outputs import Table
from isohyet.streaming.scoring import stream_rain_scoring
from isohyet.weather.preparation import SCALAR_FEATURES
from isohyet.weather.rain_model import ModelStore
from isohyet.weather.training_run import TrainingRun
from tests.support import made_up_tables
from tests.support.comparison import assert_matches_sql, run_sql
from tests.support.exact_model import (
    ExactFit,
    assert_predictions_match,
    build_design_matrix,
    objective,
)
from tests.support.frames import collect_sorted_rows
from tests.support.geometry import layer_files

INGESTED_OBSERVATIONS_SQL = f"SELECT line_id AS obs_id, * EXCLUDE (line_id, file_name) FROM ({deliveries_sql.ACCEPTED_LINES})"
LOCATED_OBSERVATIONS_SQL = (
    f"WITH observations AS ({INGESTED_OBSERVATIONS_SQL}) {READINGS_WITH_REGION}"
)


@pytest.fixture(scope="module")
def exact(data_dir):
    return ExactFit.of(data_dir)


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    """Train and save a model, returning its directory and coefficients."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    return model_dir, {
        row[:2]: row[2]
        for row in training.train_rain_classifier(spark, data_dir, model_dir).collect()
    }


def assert_report_matches(report, reference):
    """Assert that the report's counts match the reference model and its metrics agree with those counts.

    Rows with a probability near the decision threshold may be classified either way.
    """
    test_df = reference.side("test")
    probabilities = reference.score(test_df)
    rows = {row.entry: row for row in report.collect()}
    assert set(rows) == {"No", "Yes", "accuracy", "macro avg", "weighted avg"}
    for target, label in enumerate(["No", "Yes"]):
        class_probs = probabilities[test_df.target == target]
        assert (
            rows[label].support
            == rows[label].predicted_no + rows[label].predicted_yes
            == len(class_probs)
        )
        assert (
            (class_probs > 0.503).sum()
            <= rows[label].predicted_yes
            <= (class_probs > 0.497).sum()
        )

    confusion = np.array(
        [
            [rows[label].predicted_no, rows[label].predicted_yes]
            for label in ("No", "Yes")
        ]
    )
    precision, recall = (confusion.diagonal() / confusion.sum(axis) for axis in (0, 1))
    metrics = np.array(
        [precision, recall, 2 * precision * recall / (precision + recall)]
    )
    totals = [confusion.sum(), *confusion.sum(axis=0)]
    assert [rows["No"][4:], rows["Yes"][4:]] == [
        pytest.approx(column) for column in metrics.T
    ]
    assert rows["macro avg"][1:] == pytest.approx([*totals, *metrics.mean(axis=1)])
    assert rows["weighted avg"][1:] == pytest.approx(
        [*totals, *(metrics @ confusion.sum(axis=1) / confusion.sum())]
    )
    assert rows["accuracy"][1:] == pytest.approx(
        [*totals, *[confusion.trace() / confusion.sum()] * 3]
    )
    # Labels misaligned with their rows would give a recall of about 0.5.
    assert rows["macro avg"].recall_score > 0.6


def test_coefficients_minimise_the_objective(data_dir, exact, trained):
    _, coefficients = trained
    sorted_flags_sql = f"SELECT * FROM ({features_sql.FLAG_NAMES}) ORDER BY source_column DESC, flag_position"
    flags = [
        (row["feature_name"], row["flag_position"])
        for row in run_sql(data_dir, sorted_flags_sql).to_pylist()
    ]
    terms = [
        *((name, None) for name in SCALAR_FEATURES),
        *(flag for flag in flags if flag[0]),
        ("intercept", None),
    ]
    assert coefficients.keys() == set(terms)
    train_df = exact.side("train")
    x = build_design_matrix(train_df)
    y = train_df.target.to_numpy()
    fitted_weights = np.array([coefficients[term] for term in terms])
    assert objective(x, y, fitted_weights) <= objective(x, y, exact.point) * (1 + 1e-5)


def test_saved_model_retains_training_time_preprocessing(spark, trained, tmp_path):
    model_dir, coefficients = trained
    model = ModelStore(spark, model_dir).load()
    assert {
        row[:2]: row[2] for row in model.coefficient_table().collect()
    } == coefficients

    store = ModelStore(spark, str(tmp_path))
    store.save(model)
    original_encoding_df = model.preparation.encoding.table
    model.preparation.encoding.table = original_encoding_df.where(
        "source_column = 'season'"
    )
    store.save_preparation(model.preparation)
    assert collect_sorted_rows(
        store.load().preparation.encoding.table
    ) == collect_sorted_rows(original_encoding_df)


def test_one_hot_features_with_colliding_names_stay_separate(spark, tmp_path):
    tables = {
        **made_up_tables.awkward(),
        "region_overrides": [("Hub", "Z Y"), ("Tip", "Z-Y")],
    }
    coefficients = training.train_rain_classifier(
        spark, made_up_tables.write(tmp_path, tables)
    )
    assert collect_sorted_rows(
        coefficients.where("feature_name = 'region_Z_Y'"), "flag_position"
    ) == [(0,), (1,)]


def test_holdout_predictions_align_with_labels(spark, awkward_dir):
    reference = ExactFit.of(awkward_dir)
    predictions = (
        training.predict_rain_holdout(spark, awkward_dir)
        .toPandas()
        .set_index("obs_id")
        .sort_index()
    )
    assert_predictions_match(predictions, reference.score(reference.side("test")))
    assert list(predictions.actual == "Yes") == list(reference.side("test").target == 1)


def test_new_deliveries_are_scored_with_the_saved_model(
    spark, data_dir, exact, trained
):
    scored_df = training.score_new_deliveries(spark, data_dir, model_dir=trained[0])
    assert_predictions_match(
        scored_df.toPandas().set_index("line_id"),
        exact.score_readings(LOCATED_OBSERVATIONS_SQL, "region"),
    )


def test_deliveries_that_cannot_be_scored_are_quarantined(spark, tmp_path):
    tables = made_up_tables.awkward()
    tables["observations"] = [
        row
        for row in tables["observations"]
        if row["obs_date"] and row["station"] != "Tip"
    ]
    input_dir = made_up_tables.write(tmp_path / "data", tables)
    scored_df = (
        training.score_new_deliveries(spark, input_dir, str(tmp_path))
        .toPandas()
        .set_index("line_id")
    )
    assert_predictions_match(
        scored_df,
        ExactFit.of(input_dir).score_readings(LOCATED_OBSERVATIONS_SQL, "region"),
    )

    unscored_df = Table(spark, str(tmp_path / "unscored")).latest()
    assert collect_sorted_rows(unscored_df.select("reason").distinct()) == [
        ("unknown_station",),
        ("unseen_category",),
    ]
    assert (
        len(scored_df) + unscored_df.count()
        == run_sql(input_dir, INGESTED_OBSERVATIONS_SQL).num_rows
    )


def test_infinite_measurements_are_quarantined_without_affecting_other_rows(
    spark, data_dir, trained, tmp_path
):
    def score_rainfall_values(dir_name, *rainfall_values):
        common_fields = {"obs_date": "2024-03-01", "station": "Port Vellumbra"}
        lines = [
            made_up_tables.build_csv_line(**common_fields, rainfall=rainfall)
            for rainfall in rainfall_values
        ]
        csv_dir = made_up_tables.write_files(
            tmp_path / dir_name, {"a.csv": [made_up_tables.CSV_HEADER, *lines]}
        )
        return collect_sorted_rows(
            training.score_new_deliveries(
                spark, data_dir, str(tmp_path / "out"), trained[0], csv_dir
            )
        )

    assert score_rainfall_values("plain", 3, None) == score_rainfall_values(
        "overflowing", 3, None, "1e999", "-1e999", "1e308"
    )
    unscored_df = Table(spark, str(tmp_path / "out" / "unscored")).latest()
    assert collect_sorted_rows(unscored_df, "reason") == [("infinite_measurement",)] * 3


def test_streamed_readings_are_scored_exactly_once(
    spark, data_dir, exact, trained, tmp_path
):
    for _ in range(2):
        scored_df = stream_rain_scoring(
            spark, data_dir, str(tmp_path), model_dir=trained[0]
        )
    assert_predictions_match(
        scored_df.toPandas().set_index("obs_id"),
        exact.score_readings(READINGS_WITH_REGION, None),
    )
    quarantined_df = quarantined(spark.read.parquet(str(tmp_path / "predictions")))
    assert (
        scored_df.count() + quarantined_df.count()
        == pq.read_metadata(f"{data_dir}/observations.parquet").num_rows
    )


def test_interrupted_run_resumes_from_last_completed_stage(
    spark, small_dir, data_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    for method_name in ("write_features", "write_model", "write_report"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(TrainingRun, method_name, raise_interrupt)
            training.rain_forecast_holdout_report(spark, small_dir, str(tmp_path))
    for _ in range(2):
        report = training.rain_forecast_holdout_report(spark, small_dir, str(tmp_path))

    assert_report_matches(report, ExactFit.of(small_dir))
    stages = [
        "enriched",
        "preparation",
        "features",
        "classifier",
        "accuracy",
        "confusion_matrix",
        "class_report",
    ]
    assert [
        list(Table(spark, str(tmp_path / stage)).versions()) for stage in stages
    ] == [[0]] * len(stages)
    with pytest.raises(ValueError, match="began on other data"):
        training.rain_forecast_holdout_report(spark, data_dir, str(tmp_path))


def test_run_detects_changed_input_of_the_same_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(TrainingRun, "train_and_report", lambda *_: None)
    input_dir = made_up_tables.write(tmp_path / "data", made_up_tables.awkward())
    training.rain_forecast_holdout_report(spark, input_dir, str(tmp_path / "out"))
    observations_path = tmp_path / "data" / "observations.parquet"
    observations_path.write_bytes(
        observations_path.read_bytes().replace(b"Yes", b"Yep")
    )
    with pytest.raises(ValueError, match="began on other data"):
        training.rain_forecast_holdout_report(spark, input_dir, str(tmp_path / "out"))


def test_pipeline_runs_end_to_end_from_raw_lines_table(spark, data_dir, tmp_path):
    lookup_names = (
        "stations",
        "station_aliases",
        "region_overrides",
        "region_polygons",
    )
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in lookup_names
    }
    tables["observations"] = run_sql(data_dir, INGESTED_OBSERVATIONS_SQL).to_pylist()
    reference = ExactFit.of(made_up_tables.write(tmp_path, tables))
    assert_report_matches(training.rain_forecast_from_csv(spark, data_dir), reference)


def test_threshold_curve_matches_reference_model(spark, data_dir, exact):
    test_df = exact.side("test")
    dry_probs, rainy_probs = (
        exact.score(test_df[test_df.target == target]).to_numpy() for target in (0, 1)
    )
    curve = (
        evaluation.rain_threshold_curve(spark, data_dir)
        .orderBy("threshold_percent")
        .collect()
    )
    assert [row.threshold_percent for row in curve] == list(range(101))
    for percent, tp, fp, tn, fn, *_, auc in curve:
        for predicted_yes, predicted_no, class_probs in (
            (tp, fn, rainy_probs),
            (fp, tn, dry_probs),
        ):
            assert (
                (class_probs > percent / 100 + 0.003).sum()
                <= predicted_yes
                <= (class_probs > percent / 100 - 0.003).sum()
            )
            assert predicted_yes + predicted_no == len(class_probs)
    assert auc == pytest.approx((rainy_probs[:, None] > dry_probs).mean(), abs=1e-3)


def test_backtest_trains_only_on_earlier_years(spark, small_dir, empty_dir):
    rows = collect_sorted_rows(evaluation.rain_forecast_backtest(spark, small_dir))
    assert [year for year, *_ in rows] == [2022, 2023]
    for year, *counts, tp, fp, tn, fn in rows:
        reference = ExactFit.of(small_dir, features_sql.backtest_features_sql(year))
        test_df = reference.side("test")
        assert counts == [
            len(reference.side("train")),
            len(test_df),
            test_df.target.sum(),
            (test_df.target == test_df.rain_today).sum(),
        ]
        for target, predicted_yes, predicted_no in ((1, tp, fn), (0, fp, tn)):
            class_probs = reference.score(test_df[test_df.target == target])
            assert (
                (class_probs > 0.503).sum()
                <= predicted_yes
                == len(class_probs) - predicted_no
                <= (class_probs > 0.497).sum()
            )
    assert evaluation.rain_forecast_backtest(spark, empty_dir).isEmpty()


def test_backtest_has_no_forecast_when_all_training_labels_are_negative(
    spark, tmp_path
):
    dated_labels = [(date(2021, 1, 1), "No"), (date(2023, 1, 1), "Yes"), (None, "Yes")]
    readings = [
        {"obs_id": i, "station": "Hub", "obs_date": day, "rain_tomorrow": y}
        for i, (day, y) in enumerate(dated_labels)
    ]
    input_dir = made_up_tables.write(
        tmp_path, {**made_up_tables.awkward(), "observations": readings}
    )
    assert collect_sorted_rows(evaluation.rain_forecast_backtest(spark, input_dir)) == [
        (2023, 1, 1, 1, 0, None, None, None, None)
    ]


def test_pipeline_runs_end_to_end_from_csv_files_and_shapefiles(
    spark, data_dir, tmp_path
):
    lookups = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("stations", "station_aliases", "region_overrides")
    }
    polygons = pq.read_table(f"{data_dir}/region_polygons.parquet").to_pylist()
    shapefiles = {}
    for row in polygons:
        rings = row["rings"] and [
            [(vertex["x"], vertex["y"]) for vertex in ring] for ring in row["rings"]
        ]
        shapefiles.update(
            layer_files(
                f"{row['polygon_id']:05}", {row["region_label"] or "": rings}, epsg=None
            )
        )

    report = training.rain_forecast_from_csv(
        spark,
        made_up_tables.write(tmp_path / "lookups", lookups),
        output_dir=str(tmp_path / "out"),
        csv_dir=made_up_tables.write_files(
            tmp_path / "csv", made_up_tables.read_observation_files(data_dir)
        ),
        layer_dir=made_up_tables.write_files(tmp_path / "regions", shapefiles),
        assumed_crs="EPSG:4283",
    )

    reference_tables = {
        **lookups,
        "region_polygons": polygons,
        "observations": run_sql(data_dir, INGESTED_OBSERVATIONS_SQL).to_pylist(),
    }
    assert_report_matches(
        report, ExactFit.of(made_up_tables.write(tmp_path / "tables", reference_tables))
    )
    outputs = {
        table_dir.name: Table(spark, str(table_dir))
        for table_dir in (tmp_path / "out").iterdir()
    }
    assert [
        outputs[name].latest().count()
        for name in ("column_profile", "accuracy", "confusion_matrix")
    ] == [23, 1, 4]
    assert all(
        quarantined(outputs[name].latest()).count()
        for name in ("deliveries", "enriched")
    )


def test_train_features_are_independent_of_test_rows_and_row_order(
    spark, awkward_dir, tmp_path
):
    split_assignments = run_sql(awkward_dir, features_sql.SPLIT_ASSIGNMENTS).to_pylist()
    holdout_ids = {row["obs_id"] for row in split_assignments if row["side"] == "test"}
    perturbed_values = {
        **dict.fromkeys(MEASUREMENTS, 500.0),
        "wind_gust_dir": "S",
        "rain_tomorrow": "Yes",
    }
    tables = made_up_tables.awkward()
    tables["observations"] = [
        {**row, **perturbed_values} if row["obs_id"] in holdout_ids else row
        for row in reversed(tables["observations"])
    ]
    features_df = prepare_model_features(spark, made_up_tables.write(tmp_path, tables))
    expected_sql = f"SELECT * FROM ({features_sql.MODEL_FEATURES}) WHERE side = 'train'"
    assert_matches_sql(features_df.where("side = 'train'"), awkward_dir, expected_sql)


def test_non_finite_features_are_not_committed(spark, tmp_path):
    tables = made_up_tables.awkward()
    tables["observations"].append(
        {"obs_id": 999, "station": "Hub", "min_temp": math.inf, "rain_tomorrow": "No"}
    )
    with pytest.raises(ValueError, match="missing or infinite feature"):
        prepare_model_features(
            spark, made_up_tables.write(tmp_path / "data", tables), str(tmp_path)
        )
    assert not Table(spark, str(tmp_path / "features")).versions()
