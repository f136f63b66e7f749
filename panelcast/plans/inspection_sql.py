"""DuckDB reference queries for the inspection jobs."""

from panelcast.plans.common_sql import PANEL_CTES
from panelcast.plans.inspection import PROFILED_TABLES
from panelcast.schemas import DAILY_SALES_SCHEMA, DOUBLE, INPUT_SCHEMAS

_IS_MISSING = {
    field.name: (
        f"coalesce(isnan({field.name}), true)"
        if field.dataType == DOUBLE
        else f"({field.name} IS NULL)"
    )
    for table in PROFILED_TABLES
    for field in INPUT_SCHEMAS[table]
}

_COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               count(*) FILTER ({_IS_MISSING[field.name]}) AS missing_count
        FROM {table}""" for table in PROFILED_TABLES for field in INPUT_SCHEMAS[table]
)

INPUT_PROFILE = f"""
    SELECT table_name, column_name, data_type,
           (count(*) OVER (PARTITION BY table_name, data_type))::INT AS columns_of_type,
           row_count, missing_count
    FROM ({_COLUMN_PROFILES})"""

_FOREIGN_KEY_VIOLATION = "{0} IS NOT NULL AND {0} NOT IN (SELECT {0} FROM {1})".format

_VIOLATIONS = {
    "daily_sales": {
        "sales_null_key": "date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL",
        "sales_missing_count": _IS_MISSING["item_cnt_day"],
        "sales_negative_count": "item_cnt_day < 0",
        "sales_count_above_20": "item_cnt_day > 20 AND NOT isnan(item_cnt_day)",
        "sales_month_outside": "date_block_num < 0 OR date_block_num > 33",
        "sales_unknown_shop": _FOREIGN_KEY_VIOLATION("shop_id", "shops"),
        "sales_unknown_item": _FOREIGN_KEY_VIOLATION("item_id", "item_catalog"),
    },
    "forecast_pairs": {
        "pairs_unknown_shop": _FOREIGN_KEY_VIOLATION("shop_id", "shops"),
        "pairs_unknown_item": _FOREIGN_KEY_VIOLATION("item_id", "item_catalog"),
    },
    "item_catalog": {
        "catalog_null_category": "item_category_id IS NULL",
        "catalog_unknown_category": _FOREIGN_KEY_VIOLATION(
            "item_category_id", "item_categories"
        ),
    },
}

INPUT_INTEGRITY_REPORT = """
    SELECT 'sales_repeated_row' AS check_name, count(*) AS checked_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_sales)) AS violations
    FROM daily_sales""" + "".join(
    f" UNION ALL SELECT '{name}', count(*), count(*) FILTER ({condition}) FROM {table}"
    for table, checks in _VIOLATIONS.items()
    for name, condition in checks.items()
)

MISSING_VALUES_PER_ROW = f"""
    SELECT *, {" + ".join(f"{_IS_MISSING[name]}::INT" for name in DAILY_SALES_SCHEMA.names)}
              AS missing_count
    FROM daily_sales"""

SALES_PREVIEW = """
    SELECT (row_number() OVER (
               ORDER BY date_block_num, shop_id, item_id, sale_date, item_price, item_cnt_day
           ) - 1)::INT AS row_index, *
    FROM daily_sales
    QUALIFY row_index < 10"""

GRID_SIZES = f"""
    WITH {PANEL_CTES}
    SELECT date_block_num, count(DISTINCT shop_id) AS active_shops,
           count(DISTINCT item_id) AS active_items, count(*) AS grid_rows,
           count(row_count) AS filled_cells, filled_cells / grid_rows AS density
    FROM panel LEFT JOIN cells USING (date_block_num, shop_id, item_id)
    GROUP BY date_block_num"""

ACTIVITY_SPANS = f"WITH {PANEL_CTES} " + " UNION ALL ".join(
    f"""SELECT '{entity}' AS kind, {entity}_id AS member_id, min(date_block_num) AS first_month,
               max(date_block_num) AS last_month, count(DISTINCT date_block_num) AS active_months,
               last_month - first_month + 1 - active_months AS skipped_months
        FROM panel GROUP BY member_id"""
    for entity in ("shop", "item")
)

FORECAST_PAIR_COVERAGE = f"""
    WITH {PANEL_CTES}
    SELECT id,
           CASE WHEN last_row_month IS NOT NULL THEN 'has_rows'
                WHEN last_panel_month IS NOT NULL THEN 'grid_only'
                WHEN known_shop AND known_item THEN 'never_together'
                WHEN known_shop THEN 'new_item'
                WHEN known_item THEN 'new_shop'
                ELSE 'new_both' END AS status,
           last_panel_month, last_row_month
    FROM (SELECT *, shop_id IN (SELECT shop_id FROM cells) AS known_shop,
                    item_id IN (SELECT item_id FROM cells) AS known_item
          FROM forecast_pairs)
    LEFT JOIN (SELECT shop_id, item_id, max(date_block_num) AS last_panel_month
               FROM panel GROUP BY ALL) USING (shop_id, item_id)
    LEFT JOIN (SELECT shop_id, item_id, max(date_block_num) AS last_row_month
               FROM cells GROUP BY ALL) USING (shop_id, item_id)"""
