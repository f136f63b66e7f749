"""Single-machine reference implementations of the numerical jobs, using features from DuckDB."""

from functools import cache

import numpy as np
import pandas as pd

from panelcast.plans import features_sql
from panelcast.schemas import CATEGORY, PANEL_KEYS, ID, LABEL, MODEL_FEATURES, TARGET
from tests.support import run_sql


def _load_model_rows(sql: str, input_dir: str, sort_columns: list[str]) -> pd.DataFrame:
    df = (
        run_sql(sql, input_dir).to_pandas().sort_values(sort_columns, ignore_index=True)
    )
    return df.fillna({CATEGORY: -1}).assign(**{LABEL: df[TARGET].clip(0, 20)})


@cache
def train_rows(input_dir: str) -> pd.DataFrame:
    return _load_model_rows(features_sql.TRAIN_FEATURES, input_dir, PANEL_KEYS)


@cache
def forecast_rows(input_dir: str) -> pd.DataFrame:
    return _load_model_rows(features_sql.FORECAST_FEATURES, input_dir, [ID])


def standardize_features(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    train_features = train_df[MODEL_FEATURES].to_numpy(float)
    scale = np.where(np.ptp(train_features, axis=0) > 0, train_features.std(axis=0), 1)
    return (df[MODEL_FEATURES].to_numpy(float) - train_features.mean(axis=0)) / scale


def fit_least_squares(features, labels, ridge: float = 0.0) -> np.ndarray:
    """Return the intercept and weights of the minimum-norm least-squares fit."""
    features = np.asarray(features, float)
    labels = np.asarray(labels, float)
    penalty = np.sqrt(ridge * len(labels)) * np.eye(features.shape[1])
    design_matrix = np.vstack([features - features.mean(axis=0), penalty])
    targets = np.append(labels - labels.mean(), np.zeros(len(penalty)))
    weights = np.linalg.lstsq(design_matrix, targets, rcond=1e-9)[0]
    return np.append(labels.mean() - features.mean(axis=0) @ weights, weights)


def fit_predict_linear(train_features, labels, test_features) -> np.ndarray:
    intercept, *weights = fit_least_squares(train_features, labels)
    return intercept + np.asarray(test_features, float) @ weights


def find_nearest_neighbors(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``k`` nearest neighbor indices and distances, breaking ties by index."""
    indices, distances = [], []
    for query in queries:
        query_distances = np.linalg.norm(points - query, axis=1).round(9)
        indices.append(np.argsort(query_distances, kind="stable")[:k])
        distances.append(query_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def r_squared(labels, predictions) -> float:
    labels = np.asarray(labels)
    return 1 - np.mean((labels - np.asarray(predictions)) ** 2) / labels.var()
