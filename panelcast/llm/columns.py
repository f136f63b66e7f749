"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def unpack(df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten ``struct_col`` into top-level columns, overwriting any with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    Spark would inline a plain expression into every filter on its fields. Wrapping it in a
    generator (``explode``) prevents that.
    """
    temp_col = unique_column_name(df, "fields")
    return unpack(df.withColumn(temp_col, F.explode(F.array(struct))), temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_lookup_value(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` and add its ``value`` as ``output_col``.

    The join is null-safe, and unmatched rows get null. Pass a materialized table so that Spark can
    broadcast it if its files are small, or otherwise split the skewed partitions of ``df``.
    """
    join_key = unique_column_name(df, f"key_of{output_col}")
    aliased_df = lookup_df.select(
        F.col("key").alias(join_key), F.col("value").alias(output_col)
    )
    return df.join(aliased_df, key.eqNullSafe(F.col(join_key)), "left").drop(join_key)
