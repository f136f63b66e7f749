"""Streaming inference for shop-item pairs, using a pretrained model and precomputed features."""

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.defaults import FORECAST_MONTH
from panelcast.filesystem import Location
from panelcast.models.linear import LinearModel
from panelcast.operators.features import PairProfiles, model_input
from panelcast.plans.linear import fit_on_features
from panelcast.plans.store import derive_train_rows
from panelcast.runtime import resolve_output_dir
from panelcast.schemas import (
    BIGINT,
    CATEGORY,
    FORECAST,
    FORECAST_FILE_SCHEMA,
    ID,
    ITEM,
    PAIR_KEYS,
    build_schema,
)
from panelcast.sources.inputs import read_input, stream_input
from panelcast.sources.keyed import KeyedTable
from panelcast.sources.versions import (
    read_current_metadata,
    get_current_version,
    list_live_versions,
    new_version,
)
from panelcast.streaming.sinks import run_stream

PAIRS_PER_BUCKET = 50_000

_ITEM_CATEGORY_SCHEMA = build_schema({ITEM: BIGINT, CATEGORY: BIGINT})


def _open_lookup_tables(
    version: Location, profile_schema: StructType, num_buckets: int
) -> tuple[KeyedTable, ...]:
    return (
        KeyedTable(version / "pairs", profile_schema, PAIR_KEYS, [ITEM], num_buckets),
        KeyedTable(
            version / "catalog", _ITEM_CATEGORY_SCHEMA, [ITEM], [ITEM], num_buckets
        ),
    )


@dataclass(frozen=True)
class Scorer:
    """A linear model and the feature lookup tables needed to score any pair without sales data.

    Both tables are bucketed by item, so scoring a few pairs reads only a few buckets.
    """

    model: LinearModel
    month: int
    fill: dict[str, float | None]
    known: KeyedTable
    catalog: KeyedTable

    @staticmethod
    def fit_and_save(
        train_df: DataFrame, catalog: DataFrame, month: int, folder: Location
    ) -> None:
        profiles = PairProfiles.of(train_df, month)
        num_buckets = max(1, math.ceil(profiles.known.count() / PAIRS_PER_BUCKET))
        layout = {"profile": profiles.known.schema.jsonValue(), "buckets": num_buckets}
        model_params = asdict(fit_on_features(train_df))
        with new_version(
            folder, model=model_params, month=month, fill=profiles.fill, **layout
        ) as version:
            profile_table, category_table = _open_lookup_tables(
                version, profiles.known.schema, num_buckets
            )
            profile_table.replace(profiles.known)
            category_table.replace(catalog)

    @classmethod
    def load(cls, folder: Location) -> "Scorer":
        metadata = read_current_metadata(folder)
        profile_schema = StructType.fromJson(metadata["profile"])
        tables = _open_lookup_tables(
            get_current_version(folder), profile_schema, metadata["buckets"]
        )
        return cls(
            LinearModel(**metadata["model"]),
            metadata["month"],
            metadata["fill"],
            *tables,
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Return each pair's forecast, independent of the other pairs in the batch."""
        profiles = PairProfiles(self.month, self.known.read(near=pairs), self.fill)
        features_df = model_input(
            profiles.features(pairs, self.catalog.read(near=pairs))
        )
        return self.model.transform(features_df, FORECAST).select(ID, FORECAST)


def stream_forecast_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forecast_month: int = FORECAST_MONTH,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming pair exactly once. The model is fitted on the first run only."""
    folder = (
        resolve_output_dir(spark, output_dir) / "streams" / f"scoring_{forecast_month}"
    )
    scorer_dir = folder / "scorer"
    forecasts_dir = folder / "forecasts"
    if not list_live_versions(scorer_dir):
        catalog = read_input(spark, input_dir, "item_catalog")
        Scorer.fit_and_save(
            derive_train_rows(spark, input_dir), catalog, forecast_month, scorer_dir
        )
    scorer = Scorer.load(scorer_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if read_current_metadata(forecasts_dir).get("batch") != batch_id:
            with new_version(forecasts_dir, "batch", batch=batch_id) as version:
                scorer.score(batch_df).write.parquet(version.path)

    pairs = stream_input(spark, input_dir, "forecast_pairs")
    run_stream(pairs.writeStream.foreachBatch(score_batch), folder, every)
    batch_paths = [version.path for version in list_live_versions(forecasts_dir)]
    return spark.read.schema(FORECAST_FILE_SCHEMA).parquet(*batch_paths)
