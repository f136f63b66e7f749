"""Regressor interfaces used by the stacking and validation code."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Model(Protocol):
    """A fitted regressor."""

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with predictions in ``output_col``."""


class Regressor(Protocol):
    """An unfitted regressor and its hyperparameters."""

    def fit(
        self, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Model:
        """Fit ``label_col`` on non-null numeric features. A model fit on no rows predicts null."""


@dataclass(frozen=True)
class ConstantModel:
    """Predicts the same value for every row."""

    value: float | None = None

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, F.lit(self.value).cast("double"))


@dataclass(frozen=True)
class MeanBaseline:
    """Baseline that ignores all features and predicts the mean label."""

    def fit(
        self, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> ConstantModel:
        return ConstantModel(train_df.agg(F.avg(label_col)).first()[0])
