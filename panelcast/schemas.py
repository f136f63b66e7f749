"""Column names and the declared schemas of all input and output tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelcast.defaults import LAGS

MONTH = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
CATEGORY = "item_category_id"
NAME = "item_name"
SALE_DATE = "sale_date"
PRICE = "item_price"
UNITS = "item_cnt_day"
REPORT = "report_id"
DELIVERY = "delivery_id"
FILE_NAME = "file_name"
LINE_NUMBER = "line_number"

ID = "id"
TARGET = "target"
NET_UNITS = "net_units"
ROW_COUNT = "row_count"
ROW_INDEX = "row_index"
SHOP_TOTAL = "shop_month_sales"
ITEM_TOTAL = "item_month_sales"
FOLD = "fold"
HELD_OUT = "held_out"
LABEL = "label"
PREDICTION = "prediction"
FORECAST = "item_cnt_month"
ENCODING_MARKER = "mean_enc"

PAIR_KEYS = [SHOP, ITEM]
PANEL_KEYS = [MONTH, SHOP, ITEM]


def lag_name(months: int) -> str:
    """Return the column name for the target lagged by ``months`` months."""
    return f"{TARGET}_lag_{months}"


def columns_like(columns: Iterable[str], substring: str = ENCODING_MARKER) -> list[str]:
    """Return the column names containing ``substring``; by default, all mean encoding columns."""
    return [name for name in columns if substring in name]


def encoding_name(key: str) -> str:
    """Return the column name for the mean target encoding of ``key``."""
    return f"{key}_{ENCODING_MARKER}"


LAG_COLUMNS = [lag_name(months) for months in LAGS]
ENCODED_KEYS = [SHOP, ITEM, CATEGORY]
ENCODING_COLUMNS = [encoding_name(key) for key in ENCODED_KEYS]
PAIR_ENCODING_COLUMNS = [encoding_name(key) for key in PAIR_KEYS]

# Monthly totals are excluded because they leak the label and are unavailable at prediction time.
MODEL_FEATURES = [SHOP, ITEM, *LAG_COLUMNS, CATEGORY, *ENCODING_COLUMNS]

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()


def build_schema(column_types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


PANEL_KEY_TYPES = {MONTH: INT, SHOP: BIGINT, ITEM: BIGINT}
SALE_TYPES = {SALE_DATE: DateType(), **PANEL_KEY_TYPES, PRICE: DOUBLE, UNITS: DOUBLE}
FEATURE_TYPES = {
    **PANEL_KEY_TYPES,
    **dict.fromkeys([TARGET, SHOP_TOTAL, ITEM_TOTAL, *LAG_COLUMNS], DOUBLE),
    CATEGORY: BIGINT,
    **dict.fromkeys(ENCODING_COLUMNS, DOUBLE),
}

DAILY_SALES_SCHEMA = build_schema(SALE_TYPES)
EXPORT_FILES_SCHEMA = build_schema({FILE_NAME: STRING, "content": STRING})

INPUT_SCHEMAS = {
    "daily_sales": DAILY_SALES_SCHEMA,
    "forecast_pairs": build_schema({ID: BIGINT, SHOP: BIGINT, ITEM: BIGINT}),
    "pair_list": build_schema({SHOP: BIGINT, ITEM: BIGINT}),
    "item_catalog": build_schema({ITEM: BIGINT, NAME: STRING, CATEGORY: BIGINT}),
    "shops": build_schema({SHOP: BIGINT, "shop_name": STRING}),
    "item_categories": build_schema({CATEGORY: BIGINT, "item_category_name": STRING}),
    "stop_words": build_schema({"word": STRING}),
    "late_sales": build_schema(
        {
            DELIVERY: BIGINT,
            REPORT: BIGINT,
            "received_at": TimestampNTZType(),
            **SALE_TYPES,
        }
    ),
    "sales_files": EXPORT_FILES_SCHEMA,
    "item_files": EXPORT_FILES_SCHEMA,
}

# Inputs may omit these columns because no forecast depends on them.
OPTIONAL_INPUT_COLUMNS = (SALE_DATE, PRICE)

TRAIN_FEATURES_SCHEMA = build_schema(FEATURE_TYPES)
FORECAST_FILE_SCHEMA = build_schema({ID: BIGINT, FORECAST: DOUBLE})
