"""Feature store for the training and forecast tables in an output directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.defaults import FORECAST_MONTH
from panelcast.operators import features
from panelcast.operators.features import PairProfiles
from panelcast.operators.pairs import repartition_by_item
from panelcast.operators.panel import Panel
from panelcast.runtime import resolve_output_dir
from panelcast.schemas import MONTH
from panelcast.sources.inputs import get_input_versions, read_input
from panelcast.sources.tables import DerivedTable

_TRAIN_INPUTS = ("daily_sales", "item_catalog")


def build_categorized_panel(spark: SparkSession, input_dir: str) -> Panel:
    """Build the clamped sales panel and add each item's category."""
    catalog_df = read_input(spark, input_dir, "item_catalog")
    return Panel.of(read_input(spark, input_dir, "daily_sales")).with_category(
        catalog_df
    )


def derive_train_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build training features lazily. For a few passes, recomputing is cheaper than persisting."""
    return features.train_features(build_categorized_panel(spark, input_dir))


def derive_forecast_rows(
    train_df: DataFrame,
    input_dir: str,
    month: int,
    profiles: PairProfiles | None = None,
) -> DataFrame:
    """Build the forecast features that correspond to ``train_df``."""
    pairs_df = read_input(train_df.sparkSession, input_dir, "forecast_pairs")
    catalog_df = read_input(train_df.sparkSession, input_dir, "item_catalog")
    return features.build_forecast_features(
        train_df, pairs_df, catalog_df, month, profiles
    )


@dataclass(frozen=True)
class FeatureSnapshot:
    """A snapshot of both feature tables that stays readable after the store replaces them."""

    train_rows: DataFrame
    forecast_rows: DataFrame

    def train(self) -> DataFrame:
        return self.train_rows

    def forecast(self) -> DataFrame:
        return self.forecast_rows


class FeatureStore:
    """Persisted features for model jobs. Jobs with the same output directory share one build.

    A stored table is reused as long as its input files are unchanged or no longer exist.
    Rebuilding the training table also invalidates the forecast table, keeping the two consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        forecast_month: int = FORECAST_MONTH,
    ):
        self.output = resolve_output_dir(spark, output_dir)
        features_dir = self.output / "features"
        self.train_table = DerivedTable(features_dir / "train", partition_by=[MONTH])
        self.forecast_table = DerivedTable(features_dir / f"forecast_{forecast_month}")
        self._input_dir = input_dir
        self._month = forecast_month
        self._versions = get_input_versions(
            spark, input_dir, [*_TRAIN_INPUTS, "forecast_pairs"]
        )
        self._built: DataFrame | None = None

    def store_train(self, train_df: DataFrame) -> DataFrame:
        """Overwrite the training table with rows derived from the inputs, keeping extra columns."""
        self.train_table.replace(train_df, self._train_sources(train_df.columns))
        return self.train_table.read()

    def store_forecast(
        self, train_df: DataFrame, profiles: PairProfiles | None = None
    ) -> DataFrame:
        """Rebuild the forecast table from ``train_df``, which must be derived from the inputs."""
        return self._store_forecast(
            train_df, self._train_sources(train_df.columns), profiles
        )

    def refresh(self) -> None:
        """Rebuild any feature table that is missing or stale.

        If this instance built the training rows, recomputing them by item is cheaper than a shuffle.
        """
        train_df = self._stored_train()
        train_sources = self.train_table.sources()
        if not self.forecast_table.is_made_from(self._forecast_sources(train_sources)):
            can_reuse_plan = (
                self._built is not None and self._built.columns == train_df.columns
            )
            self._store_forecast(
                self._built if can_reuse_plan else repartition_by_item(train_df),
                train_sources,
            )

    def train(self) -> DataFrame:
        """Return the stored training features as labelled model input."""
        return features.model_input(self._stored_train())

    def forecast(self) -> DataFrame:
        """Return the stored forecast features as model input."""
        self.refresh()
        return features.model_input(self.forecast_table.read())

    def snapshot(self) -> FeatureSnapshot:
        """Refresh and snapshot both tables, isolating running models from later rebuilds."""
        return FeatureSnapshot(self.train(), self.forecast())

    def sources_with(self, *settings: object) -> dict[str, str]:
        """Return lineage metadata for a forecast built from the stored tables with ``settings``."""
        return self.forecast_table.sources() | {"settings": repr(settings)}

    def _train_inputs(self) -> dict[str, str]:
        return {
            table: self._versions[table]
            for table in _TRAIN_INPUTS
            if table in self._versions
        }

    def _train_sources(self, columns: Sequence[str]) -> dict[str, str]:
        return self._train_inputs() | {"columns": ",".join(columns)}

    def _forecast_sources(self, train_sources: dict[str, str]) -> dict[str, str]:
        return train_sources | self._versions | {"month": str(self._month)}

    def _store_forecast(
        self,
        train_df: DataFrame,
        train_sources: dict[str, str],
        profiles: PairProfiles | None = None,
    ) -> DataFrame:
        forecast_df = derive_forecast_rows(
            train_df, self._input_dir, self._month, profiles
        )
        self.forecast_table.replace(forecast_df, self._forecast_sources(train_sources))
        return self.forecast_table.read()

    def _stored_train(self) -> DataFrame:
        if self.train_table.is_made_from(self._train_inputs()):
            return self.train_table.read()
        self._built = derive_train_rows(self.output.spark, self._input_dir)
        return self.store_train(self._built)
