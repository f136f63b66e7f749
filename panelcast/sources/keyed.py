"""A stored table with one row per key, whose upsert cost scales with the size of the changes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.filesystem import Location
from panelcast.operators.joins import join_null_safe, union_all
from panelcast.sources.tables import StoredTable
from panelcast.sources.versions import FULL, read_current_metadata, new_version

MAX_PATCHES = 8

_BUCKET = "bucket"

# Maps each bucket to the names of the versions that contain its rows, oldest first.
BucketLayers = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class KeyedTable(StoredTable):
    """A Parquet table hashed into at most ``buckets`` buckets on the key columns ``bucket_by``.

    Changes are stored as patches and merged on read. Patches are idempotent, so retries are safe.
    A bucket's patches are compacted when it has ``MAX_PATCHES`` of them, and its base layer is
    rewritten only once they total half its size. Compaction does not read or write any other
    buckets.
    """

    key: Sequence[str]
    bucket_by: Sequence[str] = ()
    buckets: int = 64

    def replace(self, df: DataFrame, gather: bool = True) -> None:
        """Replace all rows.

        With ``gather=False``, the shuffle is skipped and each partition writes a file per bucket.
        """
        self._write(df, FULL, {}, gather)

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace rows. ``changes`` must have at most one row per key."""
        layers = self._write(changes, "patch", self._layers())
        to_compact = {
            bucket: versions if self._has_grown(bucket, versions) else versions[1:]
            for bucket, versions in layers.items()
            if len(versions) > MAX_PATCHES
        }
        if to_compact:
            retained = {
                bucket: layers[bucket][: -len(versions)]
                for bucket, versions in to_compact.items()
            }
            self._write(self._overlay(to_compact), "merged", {**layers, **retained})

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read all rows, or prune to the buckets that the rows of ``near`` hash to."""
        layers = self._layers()
        if near is not None:
            bucket_ids = {
                str(bucket)
                for (bucket,) in near.select(self._bucket()).distinct().collect()
            }
            layers = {
                bucket: versions
                for bucket, versions in layers.items()
                if bucket in bucket_ids
            }
        return self._overlay(layers)

    def _bucket(self) -> Column:
        columns = [
            F.col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        ]
        return F.pmod(F.hash(*columns), F.lit(self.buckets)) if columns else F.lit(0)

    def _layers(self) -> BucketLayers:
        metadata = read_current_metadata(self.folder)
        if self.exists() and metadata.get("layout") != [*self.bucket_by, self.buckets]:
            raise ValueError(
                f"{self.folder.path} has another layout; use a new output folder."
            )
        return metadata.get("layers", {})

    def _place(self, bucket: str, version: str) -> Location:
        return self.folder / version / f"{_BUCKET}={bucket}"

    def _has_grown(self, bucket: str, versions: Sequence[str]) -> bool:
        base_size, *patch_sizes = (
            self._place(bucket, version).size() for version in versions
        )
        return 2 * sum(patch_sizes) >= base_size

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket to avoid small files, splitting any skewed buckets.

        The rebalance hint requires adaptive query execution, which is off in stateful streams.
        """
        if not self.bucket_by:
            return df
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", _BUCKET)
        return df.repartitionByRange(_BUCKET, *self.key)

    def _write(
        self, df: DataFrame, kind: str, prior_layers: BucketLayers, gather: bool = True
    ) -> BucketLayers:
        """Write ``df`` as a new layer on top of ``prior_layers`` and return the updated layers."""
        df = self._conform(df).withColumn(_BUCKET, self._bucket())
        df = self._gathered(df) if gather else df
        layers = dict(prior_layers)
        live_versions = []
        layout = [*self.bucket_by, self.buckets]
        with new_version(
            self.folder, kind, layers=layers, needs=live_versions, layout=layout
        ) as version:
            df.write.partitionBy(_BUCKET).parquet(version.path)
            for bucket_dir in version.children(folders_only=True):
                bucket = bucket_dir.name.removeprefix(f"{_BUCKET}=")
                layers[bucket] = [*prior_layers.get(bucket, ()), version.name]
            live_versions += [
                *sorted(set().union(*prior_layers.values())),
                version.name,
            ]
        return layers

    def _overlay(self, layers: BucketLayers) -> DataFrame:
        """Merge patches into the base layers, with one scan per layer depth across all buckets."""
        bucket_paths = (
            [self._place(bucket, version).path for version in layers[bucket]]
            for bucket in layers
        )
        reader = self.folder.spark.read.schema(self.schema)
        layer_dfs = [
            reader.parquet(*filter(None, paths)) for paths in zip_longest(*bucket_paths)
        ]
        base, *patches = layer_dfs or [self._no_rows()]
        if not patches:
            return base
        changes = patches[0] if len(patches) == 1 else self._latest(patches)
        return join_null_safe(base, changes, self.key, "left_anti").unionByName(changes)

    def _latest(self, patches: Sequence[DataFrame]) -> DataFrame:
        changes = union_all(
            [patch.withColumn("_patch", F.lit(i)) for i, patch in enumerate(patches)]
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_patch"))
        )
        return (
            changes.withColumn("_place", row_number)
            .filter("_place = 1")
            .select(*self.schema.names)
        )
