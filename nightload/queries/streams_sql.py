"""DuckDB reference SQL for the output of the ``streams`` jobs after all input is processed."""

from nightload.queries.common_sql import RUNS, STANDARD_LOADS, to_money
from nightload.queries.sync_sql import FINAL_TABLES

SYNCED_TILL_TOTALS = f"""WITH {FINAL_TABLES}
SELECT service_id, sale_date, sync_id, count(*) AS item_rows, {to_money("sum(amount)")} AS amount
FROM final_pos GROUP BY ALL"""

NEWEST_ARTICLES = """SELECT * FROM articles QUALIFY 1 = row_number() OVER (
    PARTITION BY service_id, article_id
    ORDER BY sync_id DESC NULLS LAST, modified_at DESC NULLS LAST, article_name DESC NULLS LAST,
             product_line DESC NULLS LAST, sale_unit DESC NULLS LAST, list_price DESC NULLS LAST,
             remark DESC NULLS LAST, created_at DESC NULLS LAST)"""

TILL_ARRIVALS = f"""WITH {RUNS}
SELECT service_id, sync_id,
       CASE WHEN run_date IS NULL THEN 'no_run' WHEN sale_date IS NULL THEN 'undated'
            WHEN sale_date > run_date THEN 'future'
            WHEN run_date - sale_date <= 5 THEN 'in_window' ELSE 'late' END AS arrival,
       count(*) AS item_rows, {to_money("sum(amount)")} AS amount
FROM pos_items LEFT JOIN runs USING (service_id, sync_id) WHERE sync_id IS NOT NULL GROUP BY ALL"""

LAST_RUN_STATE = f"""WITH {RUNS},
counted AS (
    SELECT service_id, count(*) AS runs, count(*) - count(run_date) AS undated_runs,
           max(sync_id) FILTER (WHERE run_date IS NOT NULL) AS last_sync_id
    FROM runs WHERE service_id IS NOT NULL GROUP BY service_id)
SELECT c.*, local_time AS synced_at, run_date AS sync_date
FROM counted c LEFT JOIN runs r ON r.sync_id = c.last_sync_id"""

LATEST_LOADS = f"""WITH {STANDARD_LOADS}
SELECT service_id, table_name, file_name, loaded_at, sync_id FROM standard_loads
WHERE loaded_at IS NOT NULL QUALIFY 1 = row_number() OVER (
    PARTITION BY service_id, table_name ORDER BY loaded_at DESC, file_name DESC)"""

HOURLY_LOADS = """SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS loads,
       count(*) FILTER (WHERE bytes_loaded = 0) AS empty_loads,
       coalesce(sum(bytes_loaded), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM load_history WHERE loaded_at IS NOT NULL) GROUP BY ALL"""

LOAD_SESSIONS = f"""WITH {STANDARD_LOADS},
flagged AS (
    SELECT *, loaded_at > lag(loaded_at) OVER (PARTITION BY service_id ORDER BY loaded_at)
                          + INTERVAL 30 MINUTE AS starts
    FROM standard_loads WHERE loaded_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY service_id ORDER BY loaded_at)
                  AS session
    FROM flagged)
SELECT service_id, min(loaded_at) AS first_load_at, max(loaded_at) AS last_load_at,
       count(*) AS loads, min(sync_id) AS min_sync_id, max(sync_id) AS max_sync_id
FROM numbered GROUP BY service_id, session"""

RUN_LOAD_DELAYS = f"""WITH {STANDARD_LOADS}
SELECT r.sync_id, r.service_id, count(loaded_at) AS timely_loads,
       min(date_sub('second', synced_at_utc, loaded_at)) AS first_delay_seconds,
       max(date_sub('second', synced_at_utc, loaded_at)) AS last_delay_seconds
FROM sync_runs r LEFT JOIN standard_loads l ON l.service_id = r.service_id AND l.sync_id = r.sync_id
     AND loaded_at BETWEEN synced_at_utc AND synced_at_utc + INTERVAL 1 HOUR
GROUP BY ALL"""

TILL_ROWS_BEFORE_AND_AFTER_REPAIR = f"""WITH {FINAL_TABLES},
first_delivery AS (
    SELECT *, EXISTS (
        FROM policies p WHERE p.service_id = r.service_id AND p.sync_id <= r.sync_id
                          AND listed = 'pos_items' AND mode NOT IN ('full', 'none')) AS held
    FROM pending r WHERE NOT EXISTS (
        FROM sync_runs late WHERE late.service_id = r.service_id AND late.sync_id <= r.sync_id
                              AND late.synced_at_utc >= TIMESTAMP '2021-01-04')),
applied AS (SELECT sync_id, service_id, synced_at_utc FROM first_delivery WHERE NOT held),
at_stop AS (WITH sync_runs AS (FROM applied) FROM (WITH {FINAL_TABLES} FROM final_pos))
SELECT service_id,
       (SELECT count(*) FROM first_delivery t WHERE t.service_id = w.service_id AND held) held_runs,
       (SELECT count(*) FROM at_stop t WHERE t.service_id = w.service_id) AS rows_at_stop,
       (SELECT count(*) FROM final_pos t WHERE t.service_id = w.service_id) AS final_rows,
       {to_money("(SELECT sum(amount) FROM final_pos t WHERE t.service_id = w.service_id)")} AS amount,
       ok_entries
FROM (SELECT service_id, count(*) AS ok_entries FROM pending GROUP BY ALL) w"""
