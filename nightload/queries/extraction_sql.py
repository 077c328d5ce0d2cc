"""DuckDB SQL for the results in ``extraction``."""

from nightload.queries.common_sql import MODE, in_date_range, trim_to_null


def _profile_sql(table: str, columns: str, rows: str) -> str:
    null_count_sql = " + ".join(
        f"count(*) - count({column})" for column in columns.split(",")
    )
    return f"""SELECT '{table}' AS table_name, '{columns}' AS column_names, count(*) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table} WHERE {rows}))
            AS distinct_rows,
        {null_count_sql} AS null_cells
        FROM {table} WHERE {rows}"""


def _entry_value(key: str) -> str:
    return trim_to_null(f"json_extract_string(entry, '$.{key}')")


MASTER_TABLE_PROFILES = " UNION ALL ".join(
    [
        _profile_sql(
            "articles",
            "article_id,service_id,article_name,list_price,modified_at",
            "sync_id IS NULL",
        ),
        _profile_sql(
            "article_keys",
            "service_id,article_id,key_id,key_role,key_code",
            "sync_id IS NULL",
        ),
        _profile_sql(
            "code_map",
            "map_id,kind,code,label1,label2,sort_order,changed_at,applied",
            "true",
        ),
    ]
)

LANDED_DOCUMENTS = """SELECT 'ticket_headers' AS table_name, ticket_id AS row_id, ticket_id,
       NULL::BIGINT AS line_id, service_id, folio, sale_date, NULL::BIGINT AS article_id,
       NULL::DECIMAL(18,5) AS units, net_amount
FROM ticket_headers
UNION ALL SELECT 'ticket_lines', line_id, ticket_id, line_id, NULL, NULL, NULL, article_id, units,
       net_amount
FROM ticket_lines"""

TILL_LOOK_BACK = """SELECT * EXCLUDE (sync_id) FROM pos_items
WHERE sync_id IS NULL AND sale_date BETWEEN DATE '2020-12-26' AND DATE '2020-12-31'"""

ALL_LINES = "SELECT * FROM ticket_lines"

NOTABLE_DOCUMENTS = """SELECT ticket_id, service_id, sale_date, net_amount FROM ticket_headers
WHERE doc_status <> 'C' AND (net_amount >= 500 OR doc_type = 'D')"""

RECENT_LINES = f"""SELECT line_id, ticket_id, article_id, units, l.net_amount, service_id, sale_date
FROM ticket_lines l JOIN ticket_headers USING (ticket_id)
WHERE {in_date_range("DATE '2020-12-30'", "DATE '2021-01-04'", "created_at", "modified_at")}"""

LARGEST_LINES = """SELECT line_id,
       (row_number() OVER (ORDER BY net_amount DESC NULLS LAST, line_id))::INT AS row_no,
       ticket_id, article_id, net_amount
FROM ticket_lines QUALIFY row_no <= 1000"""

BACKFILLED_DOCUMENTS = """SELECT ticket_id, created_at::DATE AS extract_day, service_id, sale_date,
       net_amount, created_at
FROM ticket_headers WHERE created_at >= DATE '2020-10-01' AND created_at < DATE '2021-01-01'"""

ENTRIES = f"""manifests AS (
    SELECT service_id, CASE WHEN json_valid(manifest) THEN CASE WHEN json_type(manifest) = 'ARRAY'
           THEN json_extract(manifest, '$[*]') END END AS items,
           coalesce(len([i FOR i IN items IF json_type(i) IS DISTINCT FROM 'OBJECT']) = 0, false)
               AS readable
    FROM services),
entries AS (
    SELECT service_id, entry_no::INT AS entry_no, lower({_entry_value("table")}) AS table_name,
           (lower({_entry_value("active")}) = 'true') IS TRUE AS active,
           [regexp_replace(lower(trim(name, ' ')), '(?s)^.*[.]', '')
            FOR name IN string_split(nullif({_entry_value("fields")}, '*'), ',')] AS field_names,
           {_entry_value("filter")} AS row_filter,
           CASE WHEN regexp_full_match({_entry_value("limit")}, '[0-9]{{1,9}}')
                THEN {_entry_value("limit")}::INT END AS row_limit,
           {_entry_value("comment1")} AS comment1, {_entry_value("comment2")} AS comment2
    FROM (SELECT service_id, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
          FROM manifests WHERE readable))"""

MANIFEST_ENTRIES = f"WITH {ENTRIES} SELECT * FROM entries"

MANIFEST_PROBLEMS = f"""WITH {ENTRIES},
active AS (SELECT *, {MODE} AS mode FROM entries WHERE active)
SELECT service_id, 0 AS entry_no, 'unreadable' AS problem, NULL::VARCHAR AS table_name
FROM manifests WHERE NOT readable
UNION ALL SELECT service_id, entry_no, 'no_table', table_name FROM active WHERE table_name IS NULL
UNION ALL SELECT service_id, entry_no, 'repeated_table', table_name FROM active a WHERE EXISTS (
    FROM active e WHERE e.service_id = a.service_id AND e.table_name = a.table_name
                    AND e.entry_no < a.entry_no)
UNION ALL SELECT service_id, entry_no, 'filter_with_full', table_name FROM active
WHERE mode = 'full' AND row_filter IS NOT NULL
UNION ALL SELECT service_id, entry_no, 'partial_without_filter', table_name FROM active
WHERE mode IN ('window', 'year', 'month') AND row_filter IS NULL
UNION ALL SELECT service_id, entry_no, 'no_purge', table_name FROM active WHERE mode = 'none'"""
