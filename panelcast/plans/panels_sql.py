"""DuckDB SQL equivalents of the monthly aggregation and panel jobs."""

from panelcast.plans.common_sql import (
    LAG_LIST,
    NET_PANEL_CTES,
    PANEL_CTES,
    FORECAST_ROWS_CTE,
    cells,
    select_with_lags,
)

MONTHLY_SALES = cells()

SHOP_MONTH_TOTALS = f"""
    SELECT date_block_num, shop_id, shop_name, sum(target) AS shop_month_sales,
           count(DISTINCT item_id) AS items_with_rows
    FROM ({MONTHLY_SALES}) LEFT JOIN shops USING (shop_id)
    GROUP BY ALL"""

ITEM_MONTH_TOTALS = f"""
    SELECT date_block_num, item_id, sum(target) AS item_month_sales,
           count(DISTINCT shop_id) AS shops_with_rows
    FROM ({MONTHLY_SALES})
    GROUP BY ALL"""

CATEGORY_MONTH_TOTALS = f"""
    SELECT date_block_num, item_category_id, item_category_name,
           sum(target) AS category_month_sales, count(DISTINCT item_id) AS items_with_rows
    FROM ({MONTHLY_SALES})
    LEFT JOIN item_catalog USING (item_id)
    LEFT JOIN item_categories USING (item_category_id)
    GROUP BY ALL"""

DENSE_PANEL = f"WITH {PANEL_CTES} SELECT * FROM panel"

NET_SALES_PANEL = f"WITH {NET_PANEL_CTES} SELECT * FROM panel"

LAST_MONTH_PANEL = f"""
    WITH {NET_PANEL_CTES}
    SELECT *, row_number() OVER (ORDER BY shop_id, item_id) - 1 AS row_index
    FROM panel
    WHERE date_block_num = (SELECT max(date_block_num) FROM panel)"""

PAIR_MEANS = f"""
    WITH {NET_PANEL_CTES}
    SELECT shop_id, item_id, count(*) AS panel_months, count(row_count) AS months_with_rows,
           avg(panel.target) AS mean_target
    FROM panel LEFT JOIN cells USING (date_block_num, shop_id, item_id)
    GROUP BY ALL"""

_TIMELINE_CTES = f"""
    {PANEL_CTES}, {FORECAST_ROWS_CTE},
    timeline AS (
        SELECT * FROM upcoming
        UNION ALL BY NAME SELECT * FROM panel WHERE date_block_num < 34)"""

CALENDAR_LAGS = f"""
    WITH {_TIMELINE_CTES}
    SELECT date_block_num, shop_id, item_id, id, target, {LAG_LIST} FROM ({select_with_lags("timeline")})"""

LAGGED_MONTH_TOTALS = f"""
    WITH {_TIMELINE_CTES}
    SELECT date_block_num, shop_id, item_id, target,
           (SELECT coalesce(sum(target), 0) FROM panel
            WHERE date_block_num = r.date_block_num - 1 AND shop_id = r.shop_id
           ) AS shop_month_sales_lag_1,
           (SELECT coalesce(sum(target), 0) FROM panel
            WHERE date_block_num = r.date_block_num - 1 AND item_id = r.item_id
           ) AS item_month_sales_lag_1
    FROM timeline r"""

CONTIGUOUS_FOLDS = f"""
    WITH {PANEL_CTES}
    SELECT date_block_num, shop_id, item_id, row_number() OVER in_order - 1 AS row_index,
           (ntile(5) OVER in_order - 1)::INT AS fold
    FROM panel
    WINDOW in_order AS (ORDER BY date_block_num, shop_id, item_id)"""

TIME_HOLDOUT_SPLIT = f"""
    WITH {PANEL_CTES}
    SELECT date_block_num, shop_id, item_id,
           CASE WHEN date_block_num = 33 THEN 'holdout' ELSE 'train' END AS side, target, {LAG_LIST}
    FROM ({select_with_lags("panel")})
    WHERE date_block_num <= 33"""
