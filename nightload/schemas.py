"""Spark DDL schemas for the tables that the built-in jobs read."""

SCHEMAS = {
    # Settings and last-run state of each shop installation ("service").
    "services": """
        service_id STRING, synced_at TIMESTAMP_NTZ, sync_date DATE, timezone STRING,
        service_day STRING, num_days INT, last_sync_id BIGINT, company STRING,
        service_name STRING, group_name STRING, merge_target STRING,
        business_days ARRAY<STRUCT<weekday: SMALLINT, is_business: BOOLEAN>>,
        date_overrides ARRAY<STRUCT<tag: STRING, custom_date: TIMESTAMP_NTZ>>, manifest STRING
    """,
    # The store that a service belongs to. Its time zone and group take precedence.
    "stores": """
        service_id STRING, store STRING, synced_at TIMESTAMP_NTZ, sync_date DATE, timezone STRING,
        service_day STRING, num_days INT, store_name STRING, group_name STRING, last_sync_id BIGINT
    """,
    # The run registry, and the tables that each run lists with their refresh comments.
    "sync_runs": "sync_id BIGINT, service_id STRING, synced_at_utc TIMESTAMP_NTZ",
    "run_tables": """
        row_id BIGINT, sync_id BIGINT, table_name STRING, comment1 STRING, comment2 STRING
    """,
    # One row per file load, with timestamps in UTC.
    "load_history": "file_name STRING, loaded_at TIMESTAMP_NTZ, bytes_loaded BIGINT",
    # Lookup table that maps shop-entered codes to labels.
    "code_map": """
        map_id BIGINT, kind STRING, code STRING, label1 STRING, label2 STRING, sort_order INT,
        changed_at TIMESTAMP_NTZ, applied TINYINT
    """,
    # Replicated tables. sync_id is the run that delivered a row, null for the initial load.
    "pos_items": """
        service_id STRING, sync_id BIGINT, sale_date DATE, sale_time STRING, check_no BIGINT,
        item_no BIGINT, item_name STRING, category STRING, quantity INT, amount DECIMAL(18,2),
        remark STRING
    """,
    "articles": """
        service_id STRING, sync_id BIGINT, article_id BIGINT, article_name STRING,
        product_line STRING, sale_unit STRING, list_price DECIMAL(18,2), remark STRING,
        created_at TIMESTAMP_NTZ, modified_at TIMESTAMP_NTZ
    """,
    "article_keys": """
        service_id STRING, sync_id BIGINT, article_id BIGINT, key_id BIGINT, key_role STRING,
        key_code STRING
    """,
    "period_balances": """
        service_id STRING, sync_id BIGINT, table_name STRING, account_id BIGINT, period_year INT,
        period_month INT, amount DECIMAL(18,2)
    """,
    # Sales documents from the central source database.
    "ticket_headers": """
        ticket_id BIGINT, service_id STRING, register_no INT, doc_type STRING, folio STRING,
        sale_date DATE, sale_time STRING, customer_id BIGINT, exchange_rate STRING,
        doc_status STRING, payment_method STRING, net_amount DECIMAL(18,2),
        tax_amount DECIMAL(18,2), invoice_start STRING, origin_ticket_id BIGINT,
        created_at TIMESTAMP_NTZ, modified_at TIMESTAMP_NTZ
    """,
    "ticket_lines": """
        line_id BIGINT, ticket_id BIGINT, line_no INT, article_code STRING, article_id BIGINT,
        units DECIMAL(18,5), unit_price DECIMAL(18,6), discount_pct DECIMAL(18,2),
        net_amount DECIMAL(18,2)
    """,
}
