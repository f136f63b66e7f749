"""DuckDB reference queries for the file exchange jobs."""

from panelcast.plans.baselines_sql import HISTORY_MEAN_FORECAST
from panelcast.plans.common_sql import ENCODING_LIST, FEATURE_CTES, LAG_LIST

SALES_WITHOUT_NAN = """
    SELECT * REPLACE (CASE WHEN NOT isnan(item_price) THEN item_price END AS item_price,
                      CASE WHEN NOT isnan(item_cnt_day) THEN item_cnt_day END AS item_cnt_day)
    FROM daily_sales"""

LISTED_NAMES = """
    SELECT 'shops' AS table_name, shop_id AS id, nullif(shop_name, '') AS name FROM shops
    UNION ALL
    SELECT 'item_categories', item_category_id, nullif(item_category_name, '') FROM item_categories
    UNION ALL
    SELECT 'item_catalog', item_id, nullif(item_name, '') FROM item_catalog"""

FEATURE_CONTROL_TOTALS = f"""
    WITH {FEATURE_CTES}
    SELECT unnest(['csv', 'parquet']) AS file_format, *
    FROM (SELECT side, date_block_num, count(*) AS row_count,
                 count(*) FILTER (item_category_id IS NULL) AS null_categories,
                 sum(target) AS target_sum, sum(shop_month_sales + item_month_sales) AS totals_sum,
                 sum(list_sum([{LAG_LIST}])) AS lag_sum,
                 sum(list_sum([0, {ENCODING_LIST}])) AS encoding_sum
          FROM sides GROUP BY ALL)"""

EXPORTED_FORECAST = f"""
    SELECT row_number() OVER (ORDER BY shop_id, item_id) - 1 AS id, shop_id, item_id,
           round_even(item_cnt_month * 10000, 0) / 10000 AS item_cnt_month
    FROM forecast_pairs JOIN ({HISTORY_MEAN_FORECAST}) USING (id)"""
