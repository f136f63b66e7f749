"""DuckDB reference queries for the streaming results once all input has been processed."""

from panelcast.plans.common_sql import (
    LATEST_REPORTS_CTE,
    LAG_LIST,
    NET_PANEL_CTES,
    PANEL_CTES,
    FORECAST_ROWS_CTE,
    select_with_lags,
)
from panelcast.plans.ingest_sql import VALIDATED_SALES_CTES

PAIR_LAGS = f"WITH {PANEL_CTES}, {FORECAST_ROWS_CTE} SELECT id, {LAG_LIST} FROM ({select_with_lags('upcoming')})"

FORECAST_ERROR = f"""
    WITH {NET_PANEL_CTES}
    SELECT shop_id, count(*) AS pair_count, sum(panel.target) AS forecast_units,
           sum(coalesce(net_units, 0)) AS actual_units,
           sqrt(avg((panel.target - coalesce(net_units, 0)) ** 2)) AS rmse
    FROM panel LEFT JOIN (SELECT * FROM cells WHERE date_block_num = 33) USING (shop_id, item_id)
    WHERE panel.date_block_num = 32
    GROUP BY shop_id"""

LOAD_LOG = f"""
    WITH {VALIDATED_SALES_CTES}
    SELECT file_name, count(line_text) - count(reason) AS accepted_lines,
           count(reason) AS rejected_lines,
           coalesce(sum(item_cnt_day) FILTER (reason IS NULL), 0) AS net_units
    FROM sales_files LEFT JOIN checked USING (file_name)
    GROUP BY file_name"""

LATEST_REPORTS = f"WITH {LATEST_REPORTS_CTE} SELECT * FROM reports"

LATE_ARRIVALS = """
    SELECT received_at::DATE AS received_day, date_block_num, count(*) AS deliveries,
           count(DISTINCT report_id) AS reports,
           max(received_at::DATE - sale_date)::INT AS max_delay_days
    FROM late_sales
    GROUP BY ALL"""
