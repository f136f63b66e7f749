"""Profiling and schema inference for CSV files without a declared schema.

Each file has one record per line, and its first non-empty line is the header. Data lines with
malformed quoting or the wrong number of fields are counted and skipped. Values are trimmed of
spaces, and a column's inferred type is the first of ``TYPES`` that fits all its non-empty values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.filesystem import Location
from panelcast.functions import fields
from panelcast.operators.joins import union_all
from panelcast.runtime import create_local_df
from panelcast.schemas import FILE_NAME, ROW_COUNT
from panelcast.sources.headers import (
    group_files_by_header,
    parse_header,
    source_file_name,
)

TYPES = ("bigint", "double", "string")

_LINES_PER_RUN = 4096
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"

# With these options, Spark's reader drops each file's header and returns the other lines unsplit.
_WHOLE_LINES = {"header": True, "sep": "\x1f\x1e\x1d\x1c", "quote": ""}


def _infer_type_rank(value: Column) -> Column:
    """Return the index in ``TYPES`` of the first matching type, or null for an empty value."""
    is_bigint = value.rlike(r"\A-?[0-9]++\z") & value.try_cast("bigint").isNotNull()
    return F.when(is_bigint, 0).when(value.rlike(_NUMBER), 1).when(value != "", 2)


def _clean_field(field: Column) -> Column:
    return F.trim(fields.unquote(field))


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Suffix duplicate names with their index, comparing case-insensitively as Spark does."""
    lowercased = [name.lower() for name in names]
    return [
        f"{name}_{i}" if lowercased[i] in lowercased[:i] else name
        for i, name in enumerate(names)
    ]


@dataclass(frozen=True)
class UntypedFiles:
    """Each file's column ``names``, and each data ``line`` with its header's field count ``width``."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def of_contents(cls, files: DataFrame) -> "UntypedFiles":
        """Build from ``file_name`` and ``content`` rows, repartitioning lines before parsing."""
        header = fields.split_record(F.get("lines", 0))
        split_df = (
            files.select(FILE_NAME, fields.lines(F.col("content")).alias("lines"))
            .withColumn("names", F.transform(header, fields.unquote))
            .withColumn("width", F.array_size("names"))
        )
        lines = (
            split_df.select(
                FILE_NAME, "width", F.posexplode_outer("lines").alias("place", "line")
            )
            .filter(F.col("place") > 0)
            .repartition(FILE_NAME, F.floor(F.col("place") / _LINES_PER_RUN))
        )
        return cls(split_df.select(FILE_NAME, "names"), lines)

    @classmethod
    def of_folder(cls, source: Location) -> "UntypedFiles":
        """Build from a file or folder, plain or gzip. Uncompressed files are read in splits."""
        groups = [
            _read_group(header, files)
            for header, files in group_files_by_header(source).items()
        ]
        headers, lines = zip(
            *((group.headers, group.lines) for group in groups), strict=True
        )
        return cls(union_all(headers), union_all(lines))

    def profile(self) -> DataFrame:
        """Return the inferred type and the valid, skipped and missing counts per file and column.

        A column without values has a null type. A file without a well-formed header yields no rows.
        """
        fields_or_nulls = F.coalesce(
            "fields", F.array_repeat(F.lit(None).cast("string"), "width")
        )
        column_stats = (
            self._records()
            .select(
                FILE_NAME, F.posexplode(fields_or_nulls).alias("column_index", "field")
            )
            .withColumn("value", _clean_field(F.col("field")))
            .groupBy(FILE_NAME, "column_index")
            .agg(
                F.get(
                    F.lit(list(TYPES)), F.max(_infer_type_rank(F.col("value")))
                ).alias("data_type"),
                F.count("value").alias(ROW_COUNT),
                F.count_if(F.isnull("value")).alias("skipped_lines"),
                F.count_if(F.col("value") == "").alias("missing_count"),
            )
        )
        columns = F.posexplode_outer("names").alias("column_index", "column_name")
        names_df = self.headers.select(FILE_NAME, columns).filter(
            F.isnotnull("column_index")
        )
        return names_df.join(column_stats, [FILE_NAME, "column_index"], "left").fillna(
            0
        )

    def values(self, names: list[str]) -> DataFrame:
        """Parse well-formed lines into string columns called ``names``. Empty values become null."""
        columns = (
            F.nullif(_clean_field(F.get("fields", i)), F.lit(""))
            for i in range(len(names))
        )
        return (
            self._records().filter(F.isnotnull("fields")).select(*columns).toDF(*names)
        )

    def _records(self) -> DataFrame:
        valid_fields = F.when(F.array_size("fields") == F.col("width"), F.col("fields"))
        parsed_df = self.lines.withColumn("fields", fields.split_record(F.col("line")))
        return parsed_df.withColumn("fields", valid_fields)


def _read_group(header: str, files: list[Location]) -> UntypedFiles:
    spark = files[0].spark
    names = parse_header(header)
    schema = f"{FILE_NAME} string, names array<string>"
    lines = spark.read.options(**_WHOLE_LINES).csv(
        [file.path for file in files], "line string"
    )
    return UntypedFiles(
        create_local_df(spark, [(file.name, names) for file in files], schema),
        lines.select(
            source_file_name().alias(FILE_NAME),
            F.lit(len(names)).alias("width"),
            "line",
        ),
    )


def read_untyped(source: Location) -> DataFrame:
    """Read a file, or union a folder's files by column name, and infer all column types."""
    group_dfs = [
        _read_group(header, files).values(
            _deduplicate_column_names(parse_header(header))
        )
        for header, files in group_files_by_header(source).items()
    ]
    raw_df = union_all(group_dfs, allow_missing=True)
    renamed_df = raw_df.toDF(*(f"c{i}" for i in range(len(raw_df.columns))))
    ranks = renamed_df.agg(
        F.array(*(F.max(_infer_type_rank(renamed_df[c])) for c in renamed_df.columns))
    ).first()[0]
    dtypes = ["string" if rank is None else TYPES[rank] for rank in ranks]
    return renamed_df.select(
        *(renamed_df[i].cast(dtype) for i, dtype in enumerate(dtypes))
    ).toDF(*raw_df.columns)
