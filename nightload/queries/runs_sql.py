"""DuckDB reference SQL for the queries in ``runs``."""

from nightload.queries.common_sql import MODE, REPLICATED_ROWS, RUNS, STANDARD_LOADS

RUN_LOCAL_TIMES = f"""WITH {RUNS}
SELECT sync_id, service_id, zone_name, zone_source, local_time, run_date FROM runs"""

BATCH_OUTCOMES = f"""WITH {RUNS}, {REPLICATED_ROWS}
SELECT b.service_id, b.sync_id, count(*) AS landed_rows,
       CASE WHEN r.sync_id IS NULL THEN 'execution parameters do not match'
            WHEN run_date IS NULL THEN 'no local date'
            WHEN b.sync_id <= last_sync_id THEN 'already applied'
            ELSE 'ok' END AS outcome
FROM replicated b LEFT JOIN runs r ON r.service_id = b.service_id AND r.sync_id = b.sync_id
WHERE b.sync_id IS NOT NULL GROUP BY ALL"""

LISTED_POLICIES = f"""WITH listed AS (
    SELECT row_id, sync_id, lower(trim(table_name, ' ')) AS table_name, {MODE} AS mode, comment1
    FROM run_tables)
SELECT * EXCLUDE (comment1), CASE WHEN mode = 'window' THEN trim(comment1, ' ')::INT END AS days,
       sync_id IS NOT NULL AND table_name IS NOT NULL
           AND row_id = min(row_id) OVER (PARTITION BY sync_id, table_name) AS effective
FROM listed"""

SERVICE_FILES = """SELECT service_id, file_name, count(*) AS loads, max(loaded_at) AS last_loaded_at
FROM load_history JOIN services ON contains(file_name, service_id) GROUP BY ALL"""

AUDIT_ENTRIES = f"""WITH {RUNS}, {STANDARD_LOADS},
calls AS (
    SELECT service_id, sync_id, unnest(['pre', 'post']) AS phase,
           unnest([min(loaded_at), max(loaded_at)]) AS logged_at
    FROM standard_loads WHERE loaded_at IS NOT NULL GROUP BY service_id, sync_id)
SELECT phase,
       row_number() OVER (PARTITION BY phase ORDER BY logged_at, c.sync_id, c.service_id) AS id,
       CASE WHEN r.sync_id IS NULL THEN 'execution parameters do not match'
            WHEN run_date IS NULL THEN 'no local date' ELSE 'ok' END AS message,
       logged_at, c.service_id, c.sync_id
FROM calls c LEFT JOIN runs r ON r.service_id = c.service_id AND r.sync_id = c.sync_id"""
