"""DuckDB reference queries for the incremental jobs, computed as full rebuilds."""

from panelcast.plans.common_sql import (
    LATEST_REPORTS_CTE,
    PANEL_CTES,
    MONTH_TOTALS_CTE,
    cells,
    select_with_lags,
    panel,
)
from panelcast.plans.ingest_sql import VALIDATED_ITEMS_CTES

_ALL_SALES_CTES = f"""
    {LATEST_REPORTS_CTE},
    all_sales AS (SELECT * FROM daily_sales UNION ALL BY NAME SELECT * FROM reports)"""

MERGED_MONTHLY_SALES = f"""
    WITH {_ALL_SALES_CTES}
    SELECT merged.*,
           CASE WHEN closed.row_count IS NULL THEN 'inserted'
                WHEN closed.row_count < merged.row_count THEN 'updated'
                ELSE 'kept' END AS action
    FROM ({cells("all_sales")}) merged
    LEFT JOIN ({cells()}) closed USING (date_block_num, shop_id, item_id)"""

MERGED_CATALOG = f"""
    WITH {VALIDATED_ITEMS_CTES},
    changes AS (
        SELECT item_id, item_name, item_category_id FROM checked
        QUALIFY row_number() OVER (
            PARTITION BY item_id ORDER BY file_name DESC, line_number DESC) = 1)
    SELECT c.*,
           CASE WHEN o.item_id IS NULL THEN 'inserted'
                WHEN c.item_name IS DISTINCT FROM o.item_name
                  OR c.item_category_id IS DISTINCT FROM o.item_category_id THEN 'updated'
                ELSE 'kept' END AS action
    FROM changes c LEFT JOIN item_catalog o ON o.item_id = c.item_id
    UNION ALL
    SELECT *, 'kept' FROM item_catalog WHERE item_id NOT IN (SELECT item_id FROM changes)"""

MONTH_FEATURES = f"WITH {PANEL_CTES}, {MONTH_TOTALS_CTE} {select_with_lags('totaled')}"

REPAIRED_PANEL = (
    f"WITH {_ALL_SALES_CTES}, {panel(sales='all_sales')} {select_with_lags('panel')}"
)

REPAIRED_ROWS = f"""
    WITH before AS (WITH {PANEL_CTES} {select_with_lags("panel")})
    SELECT changed.*, CASE WHEN before.target IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM (SELECT * FROM ({REPAIRED_PANEL}) EXCEPT SELECT * FROM before) changed
    LEFT JOIN before USING (date_block_num, shop_id, item_id)"""
