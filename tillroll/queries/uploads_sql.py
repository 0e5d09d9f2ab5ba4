"""DuckDB reference SQL for the CSV upload queries.

The SQL cannot parse workbooks, so the workbook queries are tested against plain Python instead.
"""

from tillroll.queries.report_sql import round_to_cents, to_decimal, report_records_sql
from tillroll.queries.text_sql import (
    NUMBER_PATTERN,
    null_if_token,
    parse_number,
    parse_timestamp,
)

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\n]*'
_DATE_NAME_PATTERN = "date|time|created|updated"


def _field_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _missing_columns_sql(*expected_cols: str) -> str:
    missing_expr = (
        f"[name FOR name IN {list(expected_cols)} IF NOT list_contains(names, name)]"
    )
    return f"coalesce(array_to_string({missing_expr}, ','), '')"


def _invalid_values_sql(name: str, parsed_expr: str) -> str:
    return f"""
    SELECT file_id, record_no, 'bad_{name}', {_field_sql(name)} FROM accepted_records
    WHERE len(fields) <= len(names) AND {null_if_token(_field_sql(name))} IS NOT NULL
          AND {parsed_expr} IS NULL"""


_PARSED_CTES = rf"""
    WITH files AS (
        SELECT file_id, file_path, uploaded_at, list_filter(
            [regexp_replace(line, '\r?\n$', '') FOR line IN regexp_extract_all(
                regexp_replace(file_body, '^\x{{FEFF}}', ''), '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\n?')],
            lambda line: line != '') AS lines
        FROM csv_uploads WHERE lower(file_path) LIKE '%.csv'
    ), split AS (
        SELECT file_id, record_no, [
            if(field LIKE '"%',
               replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
               field)
            FOR field IN regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)] AS fields
        FROM (
            SELECT file_id, unnest(lines) AS line, unnest(range(len(lines))) AS record_no FROM files
        )
    ), stems AS (
        SELECT file_id, fields AS header, list_transform(fields, lambda field, position: [coalesce(
            nullif(trim(regexp_replace(lower(field), '[^\pL\pN_]+', '_', 'g'), '_'), ''),
            'column_' || position)]) AS stems
        FROM split WHERE record_no = 0
    ), headers AS (
        SELECT file_id, file_path, uploaded_at, header, coalesce(list_reduce(
            stems, lambda taken, stem: list_append(taken, list_filter(
                stem || [stem[1] || '_' || suffix FOR suffix IN range(2, len(taken) + 2)],
                lambda name: NOT list_contains(taken, name))[1])), []) AS names
        FROM files LEFT JOIN stems USING (file_id)
    ), records AS (
        SELECT file_id, record_no, names, fields
        FROM split JOIN headers USING (file_id) WHERE record_no > 0
    ), accepted_records AS (
        SELECT * FROM records WHERE list_contains(names, 'revenue')
    ), loaded AS (
        SELECT file_id, {parse_timestamp(_field_sql("date"))} AS date,
               {null_if_token(_field_sql("product"))} AS product,
               {null_if_token(_field_sql("region"))} AS region,
               {null_if_token(_field_sql("channel"))} AS channel,
               {parse_number(_field_sql("quantity"))} AS quantity, {parse_number(_field_sql("revenue"))} AS revenue
        FROM accepted_records WHERE len(fields) <= len(names)
    )"""

LOADED_ROWS = f"{_PARSED_CTES} SELECT * FROM loaded"

HEADER_MAPPING = f"""{_PARSED_CTES}
    SELECT *, regexp_matches(column_name, '{_DATE_NAME_PATTERN}') AS date_like
    FROM (
        SELECT file_id, generate_subscripts(names, 1)::INT AS position,
               unnest(header) AS raw_header, unnest(names) AS column_name
        FROM headers
    )"""

ROLE_CHECKS = f"""{_PARSED_CTES}
    SELECT file_id, list_contains(names, 'revenue') AS accepted,
           {_missing_columns_sql("revenue", "quantity", "date", "product")} AS missing_roles,
           {_missing_columns_sql("region", "channel")} AS skipped_segments,
           coalesce(array_to_string(names, ','), '') AS available_columns
    FROM headers"""

COLUMN_TYPES = rf"""{_PARSED_CTES}, cells AS (
        SELECT file_id, column_name, is_data, {null_if_token("field")} AS text
        FROM (
            SELECT file_id, unnest(names) AS column_name, unnest(fields) AS field, true AS is_data
            FROM records WHERE len(fields) <= len(names)
            UNION ALL SELECT file_id, unnest(names), NULL, false FROM headers
        )
    )
    SELECT file_id, column_name,
           CASE WHEN count(text) = 0 THEN 'empty'
                WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
                WHEN count(text) = count(try_cast(text AS BIGINT))
                     AND bool_and(regexp_full_match(text, ' *[+-]?\d+ *')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(text, '{NUMBER_PATTERN}')) THEN 'double'
                WHEN regexp_matches(column_name, '{_DATE_NAME_PATTERN}')
                     AND column_name != 'updated_by' THEN 'timestamp'
                ELSE 'string' END AS inferred_type,
           count(text) AS value_count, count(*) FILTER (is_data) - count(text) AS null_count
    FROM cells GROUP BY file_id, column_name"""

TYPE_DRIFT = f"""
    SELECT column_name, inferred_type, count(*) AS file_count,
           sum(value_count)::BIGINT AS value_count, sum(null_count)::BIGINT AS null_count,
           min(file_id) AS example_file_id
    FROM ({COLUMN_TYPES}) GROUP BY ALL"""

RECORD_PROBLEMS = f"""{_PARSED_CTES}
    SELECT file_id, record_no,
           if(len(fields) > len(names), 'too_many_fields', 'too_few_fields') AS problem,
           NULL::VARCHAR AS raw_value
    FROM accepted_records WHERE len(fields) != len(names)
    UNION ALL {_invalid_values_sql("date", parse_timestamp(_field_sql("date")))}
    UNION ALL {_invalid_values_sql("quantity", parse_number(_field_sql("quantity")))}
    UNION ALL {_invalid_values_sql("revenue", parse_number(_field_sql("revenue")))}"""

CURRENT_FILES = f"""{_PARSED_CTES}, current_versions AS (
        SELECT file_path, first(file_id ORDER BY uploaded_at DESC, file_id DESC) AS file_id,
               count(*) AS versions
        FROM headers WHERE list_contains(names, 'revenue') GROUP BY file_path
    )
    SELECT file_path, file_id, versions, count(loaded.file_id) AS row_count,
           count(revenue) AS num_orders,
           {round_to_cents(f"coalesce(sum({to_decimal('revenue')}), 0)")} AS total_revenue
    FROM current_versions LEFT JOIN loaded USING (file_id) GROUP BY ALL"""

CSV_REPORT = f"""{_PARSED_CTES}, transactions AS (
        SELECT 0 AS report_key, date AS sold_at, product, region, channel,
               {to_decimal("quantity")} AS quantity, {to_decimal("revenue")} AS revenue
        FROM loaded
    ) {report_records_sql(["region", "channel"])}"""
