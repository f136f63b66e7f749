"""DuckDB reference queries for the baseline jobs."""

from panelcast.plans.common_sql import NET_PANEL_CTES, regression_metrics_sql

BASELINE_FORECAST = f"""
    WITH {NET_PANEL_CTES}
    SELECT id, coalesce(target, 0.3343) AS item_cnt_month
    FROM forecast_pairs
    LEFT JOIN (SELECT * FROM panel WHERE date_block_num = (SELECT max(date_block_num) FROM panel))
         USING (shop_id, item_id)"""

HISTORY_MEAN_FORECAST = f"""
    WITH {NET_PANEL_CTES}
    SELECT id, coalesce(sum(target) / count(target), 0.3343) AS item_cnt_month
    FROM forecast_pairs LEFT JOIN panel USING (shop_id, item_id)
    GROUP BY id"""

_BACKTEST_CTES = f"""
    {NET_PANEL_CTES},
    replayed AS (
        SELECT r.*,
               coalesce(max(e.target) FILTER (e.date_block_num = r.date_block_num - 1), 0.3343)
                   AS last_month,
               coalesce(avg(e.target), 0.3343) AS history_mean
        FROM panel r
        LEFT JOIN panel e ON e.shop_id = r.shop_id AND e.item_id = r.item_id
                         AND e.date_block_num < r.date_block_num
        GROUP BY ALL)"""

BASELINE_BACKTEST = f"WITH {_BACKTEST_CTES} " + " UNION ALL ".join(
    f"""SELECT '{method}' AS method, date_block_num, {regression_metrics_sql("target", method)}
        FROM replayed GROUP BY date_block_num"""
    for method in ("last_month", "history_mean")
)

BASELINE_ERROR_BY_SEGMENT = f"WITH {_BACKTEST_CTES} " + " UNION ALL ".join(
    f"""SELECT '{segment}' AS segment, {key} AS segment_id, count(*) AS row_count,
               avg(last_month - target) AS mean_error,
               sqrt(avg((last_month - target) ** 2)) AS rmse
        FROM replayed LEFT JOIN item_catalog USING (item_id)
        WHERE date_block_num = 33
        GROUP BY {key}"""
    for segment, key in (("shop", "shop_id"), ("category", "item_category_id"))
)
