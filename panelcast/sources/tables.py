"""Stored tables that are replaced atomically, either in full or by month partition."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.filesystem import Location
from panelcast.operators.joins import union_all
from panelcast.runtime import create_local_df
from panelcast.schemas import MONTH
from panelcast.sources.csv import read_csv, write_csv
from panelcast.sources.versions import (
    Sources,
    read_current_metadata,
    get_current_version,
    is_made_from,
    list_live_versions,
    new_version,
)


@dataclass(frozen=True)
class StoredTable:
    """A versioned output folder whose rows have a declared schema."""

    folder: Location
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(list_live_versions(self.folder))

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _read_parquet(self, version: Location) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(version.path)

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.folder.spark, [], self.schema)


class ParquetTable(StoredTable):
    """A Parquet table that is fully replaced on each write."""

    def replace(self, df: DataFrame) -> None:
        with new_version(self.folder) as version:
            self._conform(df).write.parquet(version.path)

    def read(self) -> DataFrame:
        return self._read_parquet(get_current_version(self.folder))


@dataclass(frozen=True)
class CsvTable(StoredTable):
    """A CSV table with headers that is fully replaced on each write, preserving column order.

    Gzip files are not splittable; ``rows_per_file`` limits the rows in each file (0 for no limit).
    """

    compression: str = "none"
    rows_per_file: int = 0

    def replace(self, df: DataFrame, sources: Sources | None = None) -> None:
        with new_version(self.folder, sources=sources) as version:
            write_csv(
                df,
                version,
                compression=self.compression,
                maxRecordsPerFile=self.rows_per_file,
            )

    def read(self) -> DataFrame:
        return read_csv(get_current_version(self.folder), self.schema)


@dataclass(frozen=True)
class DerivedTable:
    """A Parquet table with any schema. Each write replaces it and records its lineage."""

    folder: Location
    partition_by: Sequence[str] = ()

    def replace(self, df: DataFrame, sources: Sources | None = None) -> None:
        with new_version(
            self.folder, sources=sources, schema=df.schema.jsonValue()
        ) as version:
            df.write.partitionBy(*self.partition_by).parquet(version.path)

    def read(self) -> DataFrame:
        version = get_current_version(self.folder)
        schema = StructType.fromJson(read_current_metadata(self.folder)["schema"])
        return (
            self.folder.spark.read.schema(schema)
            .parquet(version.path)
            .select(*schema.names)
        )

    def sources(self) -> dict[str, str]:
        """Return the inputs and settings that the current version was built from."""
        return read_current_metadata(self.folder).get("sources") or {}

    def is_made_from(self, sources: Sources) -> bool:
        return is_made_from(self.folder, sources)


class MonthlyTable(StoredTable):
    """A Parquet table partitioned by month. A write replaces only the partitions in its input."""

    def replace_months(self, df: DataFrame) -> None:
        with new_version(self.folder, "months") as version:
            self._conform(df).write.partitionBy(MONTH).parquet(version.path)

    def months(self) -> dict[int, Location]:
        """Map each stored month to the version that contains its current rows."""
        prefix = f"{MONTH}="
        return {
            int(partition.name.removeprefix(prefix)): version
            for version in list_live_versions(self.folder)
            for partition in version.children()
            if partition.name.startswith(prefix)
        }

    def read(self) -> DataFrame:
        months_by_version: dict[Location, list[int]] = {}
        for month, version in self.months().items():
            months_by_version.setdefault(version, []).append(month)
        version_dfs = [
            self._read_parquet(version).filter(F.col(MONTH).isin(months))
            for version, months in months_by_version.items()
        ]
        return union_all([self._no_rows(), *version_dfs])
