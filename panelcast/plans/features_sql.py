"""DuckDB reference queries for the encoding and feature jobs."""

from panelcast.plans.common_sql import (
    CATEGORIZED_PANEL_CTE,
    FEATURE_CTES,
    NET_PANEL_CTES,
    PANEL_CTES,
    out_of_fold_cte,
)
from panelcast.schemas import (
    ENCODED_KEYS,
    ENCODING_COLUMNS,
    LAG_COLUMNS,
    MODEL_FEATURES,
    PAIR_KEYS,
    PAIR_ENCODING_COLUMNS,
)

_GROUP_MEANS = ", ".join(
    f"avg(target) OVER (PARTITION BY {key}) AS {key}_mean_enc" for key in ENCODED_KEYS
)

GROUP_MEAN_ENCODINGS = f"WITH {PANEL_CTES}, {CATEGORIZED_PANEL_CTE} SELECT *, {_GROUP_MEANS} FROM categorized"

# Avoid a RANGE window: DuckDB 2.0 computes the wrong frame bounds when a month has many rows.
_PAST_MEANS = ", ".join(f"""(SELECT coalesce(avg(e.target), 0.3343) FROM categorized e
         WHERE e.{key} IS NOT DISTINCT FROM r.{key} AND e.date_block_num < r.date_block_num
        ) AS {key}_mean_enc""" for key in ENCODED_KEYS)

PAST_ONLY_ENCODINGS = f"WITH {PANEL_CTES}, {CATEGORIZED_PANEL_CTE} SELECT *, {_PAST_MEANS} FROM categorized r"

OUT_OF_FOLD_ENCODINGS = f"WITH {NET_PANEL_CTES}, {out_of_fold_cte('panel', PAIR_KEYS)} SELECT * FROM encoded"

_PAIR_MEANS = ", ".join(
    f"""CASE WHEN count(fold) = 0 THEN (SELECT avg({name}) FROM encoded)
             ELSE avg({name}) END AS {name}""" for name in PAIR_ENCODING_COLUMNS
)

FORECAST_PAIR_ENCODINGS = f"""
    WITH {NET_PANEL_CTES}, {out_of_fold_cte("panel", PAIR_KEYS)}
    SELECT id, {_PAIR_MEANS}, count(fold) = 0 AS is_filled
    FROM forecast_pairs LEFT JOIN encoded USING (shop_id, item_id)
    GROUP BY id"""

PAIR_ENCODINGS = f"""
    WITH {FEATURE_CTES}
    SELECT shop_id, item_id, item_category_id, avg(COLUMNS('.*_mean_enc'))
    FROM train
    GROUP BY ALL"""

TRAIN_FEATURES = f"WITH {FEATURE_CTES} SELECT * FROM train"

FORECAST_FEATURES = f"WITH {FEATURE_CTES} SELECT * FROM forecast"

_NUMERIC_FEATURE_CTES = f"""
    {FEATURE_CTES},
    numbers AS (SELECT * REPLACE (coalesce(item_category_id, -1) AS item_category_id) FROM sides)"""

_Z_SCORES = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM numbers WHERE side = 'train'))
        / (SELECT CASE WHEN min({name}) < max({name}) THEN stddev_pop({name}) ELSE 1 END
           FROM numbers WHERE side = 'train') AS z_{name}""" for name in MODEL_FEATURES
)

STANDARDIZED_FEATURES = f"""
    WITH {_NUMERIC_FEATURE_CTES}
    SELECT side, date_block_num, shop_id, item_id,
           CASE WHEN side = 'train' THEN least(target, 20) END AS label, {_Z_SCORES}
    FROM numbers"""

COMPACT_FEATURE_VECTORS = f"""
    WITH {_NUMERIC_FEATURE_CTES}
    SELECT side, date_block_num, shop_id, item_id,
           try_cast(shop_id AS INT) AS narrow_shop_id, try_cast(item_id AS INT) AS narrow_item_id,
           target::FLOAT AS label,
           [{", ".join(f"{name}::FLOAT" for name in MODEL_FEATURES)}] AS features
    FROM numbers"""

FEATURE_SUMMARY = f"WITH {FEATURE_CTES} " + " UNION ALL ".join(
    f"""SELECT '{split}' AS side, '{name}' AS column_name, count({name}) AS value_count,
               count(*) - count({name}) AS missing_count, avg({name}) AS mean_value,
               stddev_pop({name}) AS std_value, min({name}) AS min_value, max({name}) AS max_value
        FROM {split}"""
    for split in ("train", "forecast")
    for name in (
        "target",
        "shop_month_sales",
        "item_month_sales",
        *LAG_COLUMNS,
        *ENCODING_COLUMNS,
    )
)

ADDED_ENCODINGS = f"""
    WITH {FEATURE_CTES},
    extended AS (
        SELECT shop_id, item_id, {", ".join(ENCODING_COLUMNS)},
               coalesce((SELECT avg(o.target) FROM folded o
                         WHERE o.fold <> r.fold AND o.shop_id = r.shop_id
                           AND o.item_category_id IS NOT DISTINCT FROM r.item_category_id),
                        (SELECT avg(o.target) FROM folded o WHERE o.fold <> r.fold)
               ) AS shop_category_mean_enc,
               coalesce((SELECT avg(o.target) FROM folded o
                         WHERE o.fold <> r.fold AND o.shop_id = r.shop_id
                           AND o.item_id = r.item_id),
                        (SELECT avg(o.target) FROM folded o WHERE o.fold <> r.fold)
               ) AS mean_enc_pair
        FROM encoded r),
    listed AS (
        FROM extended UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('mean_enc'))))
    SELECT id, column_name, coalesce(own, overall) AS encoding, own IS NULL AS is_filled
    FROM forecast_pairs
    CROSS JOIN (SELECT column_name, avg(value) AS overall FROM listed GROUP BY ALL)
    LEFT JOIN (SELECT shop_id, item_id, column_name, avg(value) AS own FROM listed GROUP BY ALL)
    USING (shop_id, item_id, column_name)"""
