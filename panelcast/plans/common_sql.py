"""CTEs and SQL fragments shared by the DuckDB reference queries.

These are deliberately naive: they use the full grid, self-joins for lags and ``ntile`` for folds.
"""

from panelcast.defaults import LAGS

UNITS_OR_ZERO = (
    "CASE WHEN item_cnt_day IS NULL OR isnan(item_cnt_day) THEN 0 ELSE item_cnt_day END"
)
LAG_LIST = ", ".join(f"target_lag_{lag}" for lag in LAGS)
ENCODING_LIST = "shop_id_mean_enc, item_id_mean_enc, item_category_id_mean_enc"


def cells(sales: str = "daily_sales") -> str:
    """Build a query that aggregates the ``sales`` table by month, shop and item."""
    return f"""
        SELECT date_block_num, shop_id, item_id,
               sum(least(greatest({UNITS_OR_ZERO}, 0), 20)) AS target,
               sum({UNITS_OR_ZERO}) AS net_units,
               count(*) AS row_count
        FROM {sales}
        WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
        GROUP BY ALL"""


def panel(target_column: str = "target", sales: str = "daily_sales") -> str:
    """Build the ``cells`` and ``panel`` CTEs, using ``target_column`` of ``cells`` as the target."""
    return f"""
        cells AS ({cells(sales)}),
        panel AS (
            SELECT date_block_num, shop_id, item_id, coalesce(cells.{target_column}, 0) AS target
            FROM (SELECT DISTINCT date_block_num, shop_id FROM cells)
            JOIN (SELECT DISTINCT date_block_num, item_id FROM cells) USING (date_block_num)
            LEFT JOIN cells USING (date_block_num, shop_id, item_id))"""


def select_with_lags(table: str) -> str:
    """Build a query that adds lag features from ``panel`` to ``table``."""
    columns = ", ".join(
        f"coalesce(l{lag}.target, 0) AS target_lag_{lag}" for lag in LAGS
    )
    joins = " ".join(
        f"""LEFT JOIN panel l{lag} ON l{lag}.shop_id = r.shop_id AND l{lag}.item_id = r.item_id
            AND l{lag}.date_block_num = r.date_block_num - {lag}"""
        for lag in LAGS
    )
    return f"SELECT r.*, {columns} FROM {table} r {joins}"


def out_of_fold_cte(table: str, keys: list[str]) -> str:
    """Build the ``encoded`` CTE: ``table`` with folds and out-of-fold encodings of ``keys``."""
    columns = ", ".join(
        f"""coalesce(
            (SELECT avg(o.target) FROM folded o
             WHERE o.fold <> r.fold AND o.{key} IS NOT DISTINCT FROM r.{key}),
            (SELECT avg(o.target) FROM folded o WHERE o.fold <> r.fold)) AS {key}_mean_enc"""
        for key in keys
    )
    return f"""
        folded AS (
            SELECT *, (ntile(5) OVER (ORDER BY date_block_num, shop_id, item_id) - 1)::INT AS fold
            FROM {table}),
        encoded AS (SELECT r.*, {columns} FROM folded r)"""


def regression_metrics_sql(label: str, prediction: str) -> str:
    """Build the aggregate expressions for ``row_count``, ``mse``, ``rmse`` and ``r2``."""
    return f"""
        count(*) AS row_count, avg(({prediction} - {label}) ** 2) AS mse, sqrt(mse) AS rmse,
        1 - mse / nullif(var_pop({label}), 0) AS r2"""


PANEL_CTES = panel()
NET_PANEL_CTES = panel("net_units")

CATEGORIZED_PANEL_CTE = """
    categorized AS (
        SELECT panel.*, item_category_id FROM panel LEFT JOIN item_catalog USING (item_id))"""

FORECAST_ROWS_CTE = """
    upcoming AS (
        SELECT id, 34 AS date_block_num, shop_id, item_id, NULL::DOUBLE AS target
        FROM forecast_pairs)"""

MONTH_TOTALS_CTE = """
    totaled AS (
        SELECT *,
               sum(target) OVER (PARTITION BY date_block_num, shop_id) AS shop_month_sales,
               sum(target) OVER (PARTITION BY date_block_num, item_id) AS item_month_sales
        FROM panel)"""

_PAIR_ENCODINGS = ", ".join(
    f"CASE WHEN seen THEN means.{name} ELSE (SELECT avg({name}) FROM train) END AS {name}"
    for name in ENCODING_LIST.split(", ")
)

FEATURE_CTES = f"""
    {PANEL_CTES}, {MONTH_TOTALS_CTE}, {FORECAST_ROWS_CTE},
    described AS (
        SELECT r.*, item_category_id
        FROM ({select_with_lags("totaled")}) r LEFT JOIN item_catalog USING (item_id)),
    {out_of_fold_cte("described", ["shop_id", "item_id", "item_category_id"])},
    train AS (SELECT * EXCLUDE (fold) FROM encoded),
    forecast AS (
        SELECT id, date_block_num, shop_id, item_id, target,
               0::DOUBLE AS shop_month_sales, 0::DOUBLE AS item_month_sales,
               {LAG_LIST}, item_category_id, {_PAIR_ENCODINGS}
        FROM ({select_with_lags("upcoming")})
        LEFT JOIN item_catalog USING (item_id)
        LEFT JOIN (SELECT shop_id, item_id, true AS seen, avg(COLUMNS('.*_mean_enc'))
                   FROM train GROUP BY shop_id, item_id) means USING (shop_id, item_id)),
    sides AS (
        SELECT 'train' AS side, * FROM train
        UNION ALL SELECT 'forecast', * EXCLUDE (id) FROM forecast)"""

LATEST_REPORTS_CTE = """
    reports AS (
        SELECT report_id, delivery_id, sale_date, date_block_num, shop_id, item_id, item_price,
               item_cnt_day, count(*) OVER (PARTITION BY report_id) AS delivery_count
        FROM late_sales
        QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY report_id))"""
