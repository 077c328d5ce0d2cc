"""DuckDB reference SQL for the queries in ``tables``."""

from nightload.queries.common_sql import to_money, trim_to_null


def _length_validation_sql(table: str, key_column: str, **max_lengths: int) -> str:
    checks = " ".join(
        f"WHEN length(rtrim({column}, ' ')) > {max_length} THEN '{column}'"
        for column, max_length in max_lengths.items()
    )
    return f"""SELECT '{table}' AS table_name, {key_column}::VARCHAR AS row_key,
        (CASE {checks} END) IS NULL AS accepted, CASE {checks} END AS bad_column FROM {table}"""


def _parse_date_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                         AND {text} NOT LIKE '0000%' THEN try_cast({text} AS DATE) END"""


SETTINGS_VALIDATION_SQL = " UNION ALL ".join(
    [
        _length_validation_sql(
            "services",
            "service_id",
            service_id=36,
            timezone=64,
            service_day=10,
            company=10,
            service_name=100,
            group_name=100,
            merge_target=255,
        ),
        _length_validation_sql(
            "stores",
            "service_id",
            service_id=36,
            store=10,
            timezone=64,
            service_day=10,
            store_name=100,
            group_name=100,
        ),
        _length_validation_sql(
            "code_map", "map_id", kind=20, code=255, label1=255, label2=255
        ),
    ]
)

CONFORM_TICKETS_SQL = f"""WITH raw AS (
    SELECT ticket_id, sale_date, {trim_to_null("folio")} AS folio, {trim_to_null("sale_time")} AS sale_time,
           {trim_to_null("exchange_rate")} AS rate, {trim_to_null("invoice_start")} AS start
    FROM ticket_headers),
judged AS (
    SELECT *, {_parse_date_sql("start")} AS start_date, CASE
        WHEN folio IS NULL OR length(folio) > 9 THEN 'folio'
        WHEN sale_date IS NULL THEN 'sale_date'
        WHEN NOT (regexp_full_match(sale_time, '[0-9][0-9]:[0-5][0-9]') AND sale_time < '24')
        THEN 'sale_time'
        WHEN NOT regexp_full_match(rate, '[0-9]{{1,12}}([.][0-9]{{1,6}})?') THEN 'exchange_rate'
        WHEN start NOT LIKE '0000-00-00%' AND start_date IS NULL THEN 'invoice_start'
        END AS bad_column
    FROM raw)
SELECT ticket_id, bad_column, folio, sale_date, try_cast(rate AS DECIMAL(18,6)) AS exchange_rate,
       start_date AS invoice_start, 0::TINYINT AS applied
FROM judged WHERE bad_column IS NULL
UNION ALL BY NAME SELECT ticket_id, bad_column FROM judged WHERE bad_column IS NOT NULL"""

NORMALIZE_MISSING_SQL = f"""SELECT ticket_id, {trim_to_null("folio")} AS folio,
       coalesce({trim_to_null("payment_method")}, 'unknown') AS payment_method,
       nullif(customer_id, 0) AS customer_id,
       coalesce({_parse_date_sql(trim_to_null("invoice_start"))}, sale_date) AS invoice_start,
       coalesce(tax_amount, 0) AS tax_amount, coalesce(modified_at, created_at) AS changed_at
FROM ticket_headers"""

SURROGATE_IDS_SQL = """SELECT ticket_id, if(sale_date < DATE '2020-12-01', 1, 2) AS load_no,
       row_number() OVER (ORDER BY load_no, service_id, sale_date NULLS LAST, ticket_id)
           AS surrogate_id
FROM ticket_headers"""

CLUSTERED_WRITE_SQL = f"""SELECT date_trunc('month', sale_date)::DATE AS sale_month,
       count(*) AS tickets, count(DISTINCT service_id) AS services,
       min(ticket_id) AS min_ticket_id, max(ticket_id) AS max_ticket_id,
       {to_money("sum(net_amount)")} AS net_amount, 0::BIGINT AS unsorted_rows
FROM ticket_headers GROUP BY sale_month"""

CONSOLIDATED_ITEMS_SQL = f"""SELECT trim(merge_target, ' ') AS merge_target,
       coalesce({trim_to_null("st.group_name")}, {trim_to_null("sv.group_name")}) AS group_name, store,
       service_id, sale_date, check_no, item_no, quantity, amount
FROM pos_items JOIN services sv USING (service_id) LEFT JOIN stores st USING (service_id)
WHERE sync_id IS NULL AND trim(merge_target, ' ') <> ''"""
