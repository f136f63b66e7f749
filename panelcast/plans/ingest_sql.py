"""DuckDB reference queries for the CSV ingestion jobs."""

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_DATE_PATTERN = r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"


def _data_lines_cte(files_table: str, required_columns: list[str]) -> str:
    """Build the ``data_lines`` CTE: each line's fields, file header and any structural error."""
    return rf"""
        split AS (
            SELECT file_name, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS place
            FROM (SELECT file_name,
                         regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n')
                         AS lines
                  FROM {files_table})),
        records AS (
            SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY place) AS line_number,
                   CASE WHEN regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN
                       [CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                        FOR raw IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)]
                   END AS fields
            FROM split WHERE line_text <> ''),
        data_lines AS (
            SELECT r.*, h.fields AS header,
                   CASE WHEN h.fields IS NULL OR NOT list_has_all(h.fields, {required_columns})
                             OR list_unique(h.fields) < len(h.fields) THEN 'header'
                        WHEN len(r.fields) IS DISTINCT FROM len(h.fields) THEN 'shape' END AS fault
            FROM records r JOIN records h USING (file_name)
            WHERE h.line_number = 1 AND r.line_number > 1)"""


def _text(column: str) -> str:
    return f"trim(fields[list_position(header, '{column}')], ' ')"


def _try_cast_sql(column: str, pattern: str, data_type: str) -> str:
    field_expr = _text(column)
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN try_cast({field_expr} AS {data_type}) END"


VALIDATED_SALES_CTES = f"""
    {_data_lines_cte("sales_files", ["date_block_num", "shop_id", "item_id", "item_cnt_day"])},
    checked AS (
        SELECT file_name, line_text,
               CASE WHEN regexp_full_match({_text("sale_date")}, '{_DATE_PATTERN}')
                         AND {_text("sale_date")} NOT LIKE '%.0000'
                    THEN try_strptime({_text("sale_date")}, '%d.%m.%Y')::DATE END AS sale_date,
               {_try_cast_sql("date_block_num", "[0-9]+", "INT")} AS date_block_num,
               {_try_cast_sql("shop_id", "[0-9]+", "BIGINT")} AS shop_id,
               {_try_cast_sql("item_id", "[0-9]+", "BIGINT")} AS item_id,
               {_try_cast_sql("item_price", _DECIMAL_PATTERN, "DOUBLE")} AS item_price,
               {_try_cast_sql("item_cnt_day", _DECIMAL_PATTERN, "DOUBLE")} AS item_cnt_day,
               CASE WHEN fault IS NOT NULL THEN fault
                    WHEN date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL THEN 'key'
                    WHEN item_cnt_day IS NULL AND {_text("item_cnt_day")} <> '' THEN 'count'
               END AS reason
        FROM data_lines)"""

VALIDATED_ITEMS_CTES = f"""
    {_data_lines_cte("item_files", ["item_id", "item_name", "item_category_id"])},
    checked AS (
        SELECT file_name, line_number, {_try_cast_sql("item_id", "[0-9]+", "BIGINT")} AS item_id,
               nullif(fields[list_position(header, 'item_name')], '') AS item_name,
               {_try_cast_sql("item_category_id", "[0-9]+", "BIGINT")} AS item_category_id
        FROM data_lines
        WHERE fault IS NULL AND item_id IS NOT NULL
          AND (item_category_id IS NOT NULL OR {_text("item_category_id")} = ''))"""

ACCEPTED_SALES = f"""
    WITH {VALIDATED_SALES_CTES} SELECT * EXCLUDE (line_text, reason) FROM checked WHERE reason IS NULL"""

REJECTED_SALES = f"""
    WITH {VALIDATED_SALES_CTES}
    SELECT file_name, line_text, reason FROM checked WHERE reason IS NOT NULL"""

ACCEPTED_ITEMS = (
    f"WITH {VALIDATED_ITEMS_CTES} SELECT * EXCLUDE (line_number) FROM checked"
)
