"""DuckDB SQL equivalents of the item name jobs."""

from panelcast.plans.common_sql import PANEL_CTES
from panelcast.plans.text import FORMAT_TERMS

_NAMES_CTE = r"""
    names AS (
        SELECT item_id, item_category_id, coalesce(item_name, '') AS raw,
               lower(regexp_replace(raw, '[\p{Nd}()*/!+BD]', '', 'g')) AS clean_name,
               (length(raw) - length(replace(raw, '*', '')))::INT AS star_count,
               contains(clean_name, 'регион')::INT AS regional,
               contains(raw, 'BD')::INT AS blu_ray
        FROM item_catalog)"""

_TFIDF_CTES = (
    _NAMES_CTE
    + r""",
    counts AS (
        SELECT name_form, item_id, term, count(*)::INT AS term_count
        FROM (SELECT name_form, item_id, unnest(regexp_extract_all(text, '[\pL\pN_]+')) AS term
              FROM (SELECT 'raw' AS name_form, item_id, lower(raw) AS text FROM names
                    UNION ALL SELECT 'clean', item_id, clean_name FROM names))
        WHERE regexp_matches(term, '[a-z]')
        GROUP BY ALL),
    vocabulary AS (
        SELECT name_form, term,
               row_number() OVER (PARTITION BY name_form ORDER BY term) - 1 AS term_index,
               count(*) AS doc_freq,
               ln((1 + (SELECT count(*) FROM item_catalog)) / (1 + count(*))) + 1 AS idf
        FROM counts
        GROUP BY name_form, term),
    weighted AS (
        SELECT *, term_count * idf
                  / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY name_form, item_id))
                  AS weight
        FROM counts JOIN vocabulary USING (name_form, term)),
    described AS (
        SELECT names.*, coalesce(terms, []) AS terms, coalesce(weights, []) AS weights,
               coalesce(term_indices, []) AS term_indices
        FROM names
        LEFT JOIN (SELECT item_id, list(term ORDER BY term) AS terms,
                          list(weight ORDER BY term) AS weights,
                          list(term_index::INT ORDER BY term) AS term_indices
                   FROM weighted WHERE name_form = 'clean' GROUP BY item_id) USING (item_id))"""
)

ITEM_NAME_FEATURES = f"""
    WITH {_NAMES_CTE} SELECT item_id, clean_name, star_count, regional, blu_ray FROM names"""

NAME_TOKENS_WITHOUT_STOP_WORDS = r"""
    SELECT item_id, [word FOR word IN words IF NOT list_contains(stop_list, word)] AS tokens,
           (len(words) - len(tokens))::INT AS dropped_count
    FROM (SELECT item_id,
                 regexp_extract_all(lower(coalesce(item_name, '')), '[\pL\pN_]+') AS words,
                 (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
          FROM item_catalog)"""

NAME_VOCABULARY = f"WITH {_TFIDF_CTES} SELECT * FROM vocabulary"

RAW_NAME_TFIDF = f"""
    WITH {_TFIDF_CTES}
    SELECT item_id, term, term_count, weight FROM weighted WHERE name_form = 'raw'"""

ITEM_TERM_VECTORS = f"""
    WITH {_TFIDF_CTES}
    SELECT item_id,
           (SELECT count(*) FROM vocabulary WHERE name_form = 'clean')::INT AS vocabulary_size,
           term_indices, weights
    FROM described"""

_TERM_COLUMNS = ", ".join(
    f"coalesce(weights[list_position(terms, '{term}')], 0) AS tfidf_{term}"
    for term in FORMAT_TERMS
)

ITEM_TERM_COLUMNS = f"""
    WITH {_TFIDF_CTES} SELECT item_id, item_category_id, {_TERM_COLUMNS} FROM described"""

TEXT_FEATURE_TABLE = f"""
    WITH {PANEL_CTES}, {_TFIDF_CTES}
    SELECT date_block_num, shop_id, item_id, item_category_id, clean_name, star_count, regional,
           blu_ray, terms, weights
    FROM panel LEFT JOIN described USING (item_id)"""
