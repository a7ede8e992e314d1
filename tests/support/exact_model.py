"""Reference class-balanced logistic regression, solved to convergence in NumPy on features prepared by DuckDB."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from isohyet.plans import features_sql
from isohyet.weather.preparation import SCALAR_FEATURES
from tests.support.comparison import run_sql


def objective(x: np.ndarray, y: np.ndarray, params: np.ndarray) -> float:
    """Return the weighted log loss plus half the squared L2 norm of the coefficients; the intercept is ``params[-1]``."""
    margin = (2 * y - 1) * (x @ params[:-1] + params[-1])
    return (
        _balanced_sample_weights(y) @ np.logaddexp(0, -margin)
        + params[:-1] @ params[:-1] / 2
    )


def solve_logistic_regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the parameters that minimise :func:`objective`, using damped Newton steps."""
    design_matrix = np.column_stack([x, np.ones(len(x))])
    sample_weights = _balanced_sample_weights(y)
    l2_penalty = np.diag([1.0] * x.shape[1] + [0.0])
    params = np.zeros(x.shape[1] + 1)
    for _ in range(200):
        probabilities = predict_probabilities(x, params)
        gradient = (
            design_matrix.T @ (sample_weights * (probabilities - y))
            + l2_penalty @ params
        )
        if np.abs(gradient).max() < 1e-7:
            return params
        params -= 0.7 * np.linalg.solve(
            (design_matrix.T * (sample_weights * probabilities * (1 - probabilities)))
            @ design_matrix
            + l2_penalty,
            gradient,
        )
    raise AssertionError("The exact fit did not converge.")


def predict_probabilities(x: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row."""
    return (1 + np.tanh((x @ params[:-1] + params[-1]) / 2)) / 2


def build_design_matrix(
    features: pd.DataFrame,
    flag_columns: tuple[str, ...] = ("season_flags", "region_flags"),
) -> np.ndarray:
    """Stack the scalar features and the given flag columns into a design matrix."""
    return np.column_stack(
        [
            features[list(SCALAR_FEATURES)],
            *(np.vstack(features[name]) for name in flag_columns),
        ]
    )


@dataclass(frozen=True)
class ExactFit:
    """A data directory's features, indexed by ``obs_id``, and the reference model fitted on its training split."""

    data_dir: str
    features: pd.DataFrame
    point: np.ndarray

    @classmethod
    def of(cls, data_dir: str, query: str = features_sql.MODEL_FEATURES) -> ExactFit:
        features = run_sql(data_dir, query).to_pandas().set_index("obs_id").sort_index()
        train = features[features.side == "train"]
        return cls(
            data_dir,
            features,
            solve_logistic_regression(
                build_design_matrix(train), train.target.to_numpy()
            ),
        )

    def side(self, split: str) -> pd.DataFrame:
        return self.features[self.features.side == split]

    def score(self, features: pd.DataFrame) -> pd.Series:
        return pd.Series(
            predict_probabilities(build_design_matrix(features), self.point),
            features.index,
        ).sort_index()

    def score_readings(
        self, located_sql: str, imputation_groups: str | None
    ) -> pd.Series:
        """Return probabilities for the readings from a DuckDB query, skipping rows with a null latitude."""
        feature_query = features_sql.features_of(
            f"(SELECT * FROM ({located_sql}) WHERE latitude IS NOT NULL)",
            imputation_groups,
        )
        feature_table = run_sql(
            self.data_dir, f"WITH {features_sql.FITTED_CTES} {feature_query}"
        )
        return self.score(feature_table.to_pandas().set_index("obs_id"))


def assert_predictions_match(predictions: pd.DataFrame, expected: pd.Series) -> None:
    """Assert matching row IDs, probabilities within tolerance, and labels consistent with a 0.5 threshold."""
    predictions = predictions.sort_index()
    assert list(predictions.index) == list(expected.index)
    np.testing.assert_allclose(predictions.probability, expected, atol=0.005)
    assert list(predictions.prediction) == [
        "Yes" if probability > 0.5 else "No" for probability in predictions.probability
    ]


def _balanced_sample_weights(y: np.ndarray) -> np.ndarray:
    return len(y) / (2 * np.bincount(y)[y])
