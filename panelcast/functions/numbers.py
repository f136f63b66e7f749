"""Column expressions for counts, features and forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from panelcast.defaults import FORECAST_DECIMALS, HOLDOUT_FRACTION, SEED, UNITS_RANGE

_HASH_BUCKETS = 1 << 32


def clamp(value: Column, bounds: tuple[float, float] = UNITS_RANGE) -> Column:
    """Clamp ``value`` to ``bounds``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low, high = bounds
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0.0))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.when(~F.isnan(value), value)


def daily_target_units(units: Column, clamped: bool) -> Column:
    """Return the daily units to sum into the monthly target, treating null and NaN as 0."""
    filled_units = null_to_zero(nan_to_null(units))
    return clamp(filled_units) if clamped else filled_units


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(field: StructField) -> Column:
    """Return whether the column's value is null or NaN."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def round_forecast(value: Column, decimals: int = FORECAST_DECIMALS) -> Column:
    """Round half to even at ``decimals`` places by scaling in binary floating point.

    ``bround`` uses a double's decimal representation instead, and differs on values like 0.00015.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def held_out(
    keys: Sequence[str], fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """Flag a random ``fraction`` of keys by hash, so row order and retries do not affect it."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_BUCKETS))
    return bucket < int(fraction * _HASH_BUCKETS)
