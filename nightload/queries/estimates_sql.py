"""DuckDB SQL for the only exact result in ``estimates``."""

EDIT_LAGS = """WITH lags AS (
    SELECT doc_type, (greatest(created_at, modified_at)::DATE - sale_date)::INT AS lag
    FROM ticket_headers WHERE lag IS NOT NULL),
sorted AS (
    SELECT doc_type, count(*) AS tickets, count(*) FILTER (WHERE lag > 5) AS beyond_window,
           list(lag ORDER BY lag) AS lags
    FROM lags GROUP BY doc_type)
SELECT doc_type, tickets, beyond_window, lags[(tickets * 50 + 99) // 100] AS p50_days,
       lags[(tickets * 90 + 99) // 100] AS p90_days, lags[(tickets * 99 + 99) // 100] AS p99_days
FROM sorted"""
