"""DuckDB SQL for the results in ``monitoring``."""

from nightload.queries.common_sql import (
    REPLICATED_ROWS,
    RUNS,
    STANDARD_LOADS,
    to_money,
    is_working_day,
)

WINDOW_CHANGES = f"""WITH {RUNS},
next_run AS (FROM pending QUALIFY sync_id = min(sync_id) OVER (PARTITION BY service_id)),
inside AS (
    SELECT t.* FROM next_run p JOIN listings USING (sync_id) JOIN pos_items t USING (service_id)
    WHERE listed = 'pos_items' AND sale_date BETWEEN run_date - days AND run_date
      AND (t.sync_id IS NULL OR t.sync_id = p.sync_id)),
stored AS (SELECT * EXCLUDE (sync_id) FROM inside WHERE sync_id IS NULL),
batch AS (SELECT * EXCLUDE (sync_id) FROM inside WHERE sync_id IS NOT NULL),
changes AS (
    SELECT *, 0 AS sign FROM (FROM stored INTERSECT ALL FROM batch)
    UNION ALL SELECT *, 1 FROM (FROM batch EXCEPT ALL FROM stored)
    UNION ALL SELECT *, -1 FROM (FROM stored EXCEPT ALL FROM batch))
SELECT service_id, sale_date, count(*) FILTER (WHERE sign = 0) AS unchanged_rows,
       count(*) FILTER (WHERE sign = 1) AS added_rows,
       count(*) FILTER (WHERE sign = -1) AS removed_rows,
       {to_money("sum(sign * amount::DECIMAL(28,2))")} AS amount_change
FROM changes GROUP BY ALL"""

COVERAGE_GAPS = f"""WITH {RUNS},
covering AS (
    FROM runs JOIN listings USING (sync_id) WHERE listed = 'pos_items' AND run_date IS NOT NULL),
span AS (
    SELECT service_id,
           unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day
    FROM covering GROUP BY service_id),
missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY service_id ORDER BY day))::INT AS stretch
    FROM span s WHERE NOT EXISTS (
        FROM covering c WHERE c.service_id = s.service_id AND day <= run_date
                          AND (mode = 'full' OR day >= run_date - coalesce(days, 0))))
SELECT service_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM missed GROUP BY service_id, stretch"""

DAYS_WITHOUT_SALES = f"""WITH sold AS (
    SELECT DISTINCT service_id, sale_date FROM pos_items
    WHERE sync_id IS NULL AND year(sale_date) BETWEEN 2011 AND 2021),
span AS (
    SELECT service_id, business_days, unnest(generate_series(
        min(sale_date), least(sync_date, DATE '2021-12-31'), INTERVAL 1 DAY))::DATE AS missing_day
    FROM sold JOIN services USING (service_id) WHERE sync_date IS NOT NULL
    GROUP BY service_id, business_days, sync_date)
SELECT service_id, missing_day, max(sale_date) AS previous_sale_date
FROM span JOIN sold USING (service_id) WHERE sale_date <= missing_day AND {is_working_day("missing_day")}
GROUP BY ALL HAVING max(sale_date) < missing_day"""

UNMATCHED_RUN_FILES = f"""WITH {STANDARD_LOADS},
expected AS (
    SELECT service_id, sync_id, lower(trim(table_name, ' ')) AS table_name
    FROM run_tables JOIN sync_runs USING (sync_id)
    WHERE service_id IS NOT NULL AND table_name IS NOT NULL),
loaded AS (SELECT service_id, sync_id, table_name FROM standard_loads)
SELECT *, 'not_loaded' AS problem FROM (FROM expected EXCEPT FROM loaded)
UNION ALL SELECT *, 'not_listed' FROM (FROM loaded EXCEPT FROM expected)"""

BACKLOG = f"""WITH {RUNS}, {REPLICATED_ROWS},
figures AS (
    SELECT service_id,
           (SELECT max(synced_at_utc) FROM sync_runs r WHERE r.service_id = s.service_id)
               AS last_run_utc,
           (SELECT count(*) FROM pending p WHERE p.service_id = s.service_id) AS pending_runs,
           (SELECT count(*) FROM pending p JOIN replicated USING (service_id, sync_id)
            WHERE p.service_id = s.service_id) AS pending_rows,
           (SELECT max(synced_at_utc) FROM sync_runs) AS newest
    FROM services s)
SELECT service_id, last_run_utc, date_sub('hour', last_run_utc, newest) AS idle_hours, pending_runs,
       pending_rows,
       CASE WHEN last_run_utc IS NULL THEN 'never' WHEN idle_hours >= 120 THEN 'stalled'
            WHEN pending_runs > 0 THEN 'behind' ELSE 'current' END AS health
FROM figures"""

VOLUME_ALERTS = f"""WITH {STANDARD_LOADS},
files AS (
    SELECT service_id, table_name, sync_id, file_name, max(bytes_loaded) AS bytes
    FROM standard_loads WHERE bytes_loaded IS NOT NULL GROUP BY ALL),
batches AS (
    SELECT service_id, table_name, sync_id, sum(bytes)::BIGINT AS batch_bytes
    FROM files GROUP BY ALL),
judged AS (
    SELECT *, quantile_disc(batch_bytes, 0.5) OVER w AS usual_bytes FROM batches
    WINDOW w AS (PARTITION BY service_id, table_name ORDER BY sync_id
                 ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 7)
SELECT *, CASE WHEN 4::HUGEINT * batch_bytes < usual_bytes THEN 'low'
               WHEN batch_bytes > 4::HUGEINT * usual_bytes THEN 'high' END AS alert
FROM judged WHERE alert IS NOT NULL"""

REFUSED_ROWS = f"""WITH {RUNS},
landed AS (
    SELECT service_id, sync_id, 'pos_items' AS table_name, sale_date FROM pos_items
    UNION ALL BY NAME SELECT service_id, sync_id, 'articles' AS table_name FROM articles
    UNION ALL BY NAME SELECT service_id, sync_id, 'article_keys' AS table_name FROM article_keys
    UNION ALL BY NAME SELECT service_id, sync_id, 'period_balances' AS table_name,
           b.table_name AS own_name, period_year, period_month
    FROM period_balances b),
judged AS (
    SELECT t.service_id, table_name, CASE
        WHEN r.sync_id IS NULL THEN 'execution parameters do not match'
        WHEN run_date IS NULL THEN 'no local date'
        WHEN t.sync_id <= last_sync_id THEN 'already applied'
        WHEN mode IS NULL THEN 'table not listed by the run'
        WHEN (CASE table_name || ' ' || mode
              WHEN 'pos_items window' THEN sale_date BETWEEN run_date - days AND run_date
              WHEN 'period_balances year' THEN period_year >= year(run_date) - 1
              WHEN 'period_balances month' THEN period_year = year(run_date)
                   AND period_month IN (month(run_date) - 1, month(run_date))
              ELSE true END) IS NOT TRUE THEN 'outside the refreshed range' END AS reason
    FROM landed t LEFT JOIN runs r ON r.service_id = t.service_id AND r.sync_id = t.sync_id
    LEFT JOIN listings l ON l.sync_id = t.sync_id AND listed = coalesce(own_name, table_name)
    WHERE t.sync_id IS NOT NULL)
SELECT *, count(*) AS refused_rows FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""

ADVISED_LOOK_BACKS = f"""WITH {RUNS},
days AS (SELECT DISTINCT service_id, run_date FROM runs WHERE run_date IS NOT NULL),
outages AS (
    SELECT d.service_id, max(d.run_date - e.run_date)::INT AS outage_days
    FROM days d ASOF JOIN days e ON d.service_id = e.service_id AND d.run_date > e.run_date
    GROUP BY ALL),
edits AS (
    SELECT service_id, list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS edit_days
    FROM (SELECT service_id, (greatest(created_at, modified_at)::DATE - sale_date)::INT AS lag
          FROM ticket_headers WHERE lag > 5)
    GROUP BY service_id)
SELECT service_id, num_days, outage_days, edit_days,
       greatest(outage_days, edit_days, 5) AS advised_days
FROM services LEFT JOIN outages USING (service_id) LEFT JOIN edits USING (service_id)"""
