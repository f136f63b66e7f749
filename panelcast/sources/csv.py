"""Read and write UTF-8 CSV with headers, plain or gzipped, resolving types by column name."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from panelcast.filesystem import Location
from panelcast.functions.fields import to_day_first_date
from panelcast.functions.numbers import nan_to_null
from panelcast.operators.joins import union_all
from panelcast.sources.headers import group_files_by_header
from panelcast.sources.untyped import read_untyped

# RFC 4180: quotes are escaped by doubling; everything else, including outer whitespace, is literal.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its schema."""


def _parse(raw_col: Column, field: StructField, source_name: str) -> Column:
    """Parse strings as the field's type. Blanks become null and invalid values fail the job."""
    dtype = field.dataType
    parse_attempts = [raw_col.try_cast(dtype)]
    if isinstance(dtype, IntegralType):
        # DataFrame libraries write integer columns containing nulls as floats, e.g. 12.0.
        parse_attempts.append(F.regexp_replace(raw_col, r"\.0+\z", "").try_cast(dtype))
    elif isinstance(dtype, DateType):
        parse_attempts.insert(0, to_day_first_date(raw_col))
    error_prefix = f"{source_name}: {field.name} must be of type {dtype.simpleString()}, but holds "
    error_expr = F.raise_error(F.concat(F.lit(error_prefix), raw_col))
    return F.coalesce(
        *parse_attempts, F.when(F.trim(raw_col) != "", error_expr).cast(dtype)
    )


def cast_to_declared_type(
    actual_field: StructField, declared_field: StructField, source_name: str
) -> Column:
    """Cast a source column to its declared type, parsing strings where needed."""
    if actual_field.dataType == StringType() != declared_field.dataType:
        return _parse(F.col(actual_field.name), declared_field, source_name)
    return F.col(actual_field.name).cast(declared_field.dataType)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_name: str,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Select the columns of ``schema`` by case-insensitive name and cast to their declared types.

    Missing ``optional_columns`` become null. ``source_name`` identifies the table in error messages.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}
    missing = [
        name
        for name in schema.names
        if name not in fields_by_name and name not in optional_columns
    ]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the required column(s) {', '.join(missing)}; "
            f"it has {', '.join(df.columns) or 'none'}."
        )

    def resolve_column(field: StructField) -> Column:
        actual_field = fields_by_name.get(field.name)
        if actual_field is None:
            return F.lit(None).cast(field.dataType)
        return cast_to_declared_type(actual_field, field, source_name)

    return df.select(*(resolve_column(field).alias(field.name) for field in schema))


def read_options(schema: StructType) -> dict[str, object]:
    """Return the CSV reader options for ``schema``.

    Only string columns can contain line breaks, so files without them stay splittable. A file whose
    header differs from the others in the same scan is rejected rather than read by position.
    """
    has_string_columns = any(field.dataType == StringType() for field in schema)
    return {**_DIALECT, "multiLine": has_string_columns, "enforceSchema": False}


def read_as_text(source: Location, schema: StructType) -> list[DataFrame]:
    """Read a CSV file or directory as strings, returning one DataFrame per distinct header."""
    reader = source.spark.read.options(**read_options(schema))
    return [
        reader.csv([file.path for file in files])
        for files in group_files_by_header(source).values()
    ]


def read_csv(
    source: Location,
    schema: StructType | None = None,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or directory, allowing column order to differ between files.

    The schema is applied by name after reading because Spark would apply it by position. Without a
    schema, all columns are read and their types are inferred from the full data.
    """
    if schema is None:
        return read_untyped(source)
    raw_dfs = read_as_text(source, schema)
    return union_all(
        [conform_to_schema(df, schema, source.path, optional_columns) for df in raw_dfs]
    )


def write_csv(df: DataFrame, output_dir: Location, **options: object) -> None:
    """Write one CSV file per partition to a new directory. Null and NaN become empty fields."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    cleaned_df = df.withColumns(
        {name: nan_to_null(F.col(name)) for name in float_columns}
    )
    cleaned_df.write.options(**{**_DIALECT, "lineSep": "\n", **options}).csv(
        output_dir.path
    )
