"""DuckDB reference SQL for the queries in ``sync``."""

from nightload.queries.calendars_sql import NAMED_PERIODS, SYNC_DATES
from nightload.queries.common_sql import (
    REPLICATED_ROWS,
    RUNS,
    STANDARD_LOADS,
    in_date_range,
    to_local_time,
    to_money,
)


def _in_window(policy_alias: str, *time_columns: str) -> str:
    return in_date_range(
        f"{policy_alias}.run_date - {policy_alias}.days",
        f"{policy_alias}.run_date",
        *time_columns,
    )


def _is_later_run(run_alias: str, row_alias: str) -> str:
    return f"""{run_alias}.service_id = {row_alias}.service_id
               AND ({row_alias}.sync_id IS NULL OR {run_alias}.sync_id > {row_alias}.sync_id)"""


def _delivered_rows_sql(
    table: str, listed_name_expr: str, accept_condition: str = "true"
) -> str:
    return f"""SELECT * FROM {table} t WHERE sync_id IS NULL OR EXISTS (
        FROM policies p WHERE p.service_id = t.service_id AND p.sync_id = t.sync_id
                          AND p.listed = {listed_name_expr} AND ({accept_condition}))"""


_POS_RANGE = f"(p.mode = 'full' OR {_in_window('p', 't.sale_date')})"
_ARTICLE_RANGE = (
    f"(p.mode = 'full' OR {_in_window('p', 't.created_at', 't.modified_at')})"
)
_BALANCE_RANGE = """coalesce(CASE p.mode
    WHEN 'full' THEN true
    WHEN 'year' THEN t.period_year >= year(p.run_date) - 1
    WHEN 'month' THEN t.period_year = year(p.run_date)
                      AND t.period_month IN (month(p.run_date) - 1, month(p.run_date))
    END, false)"""
_POS_ADMITTED = f"p.mode <> 'window' OR {_POS_RANGE}"
_BALANCE_ADMITTED = f"p.mode IN ('window', 'none') OR {_BALANCE_RANGE}"

FINAL_TABLES = f"""{RUNS},
delivered_pos AS ({_delivered_rows_sql("pos_items", "'pos_items'", _POS_ADMITTED)}),
final_pos AS (
    FROM delivered_pos t WHERE NOT EXISTS (
        FROM policies p WHERE p.listed = 'pos_items' AND {_is_later_run("p", "t")} AND {_POS_RANGE})),
delivered_balances AS ({_delivered_rows_sql("period_balances", "t.table_name", _BALANCE_ADMITTED)}),
final_balances AS (
    FROM delivered_balances t WHERE NOT EXISTS (
        FROM policies p WHERE p.listed = t.table_name AND {_is_later_run("p", "t")} AND {_BALANCE_RANGE})),
versions AS (
    FROM ({_delivered_rows_sql("articles", "'articles'")})
    QUALIFY sync_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY service_id, sync_id, article_id
        ORDER BY modified_at DESC NULLS LAST, article_name DESC NULLS LAST,
                 product_line DESC NULLS LAST, sale_unit DESC NULLS LAST,
                 list_price DESC NULLS LAST, remark DESC NULLS LAST, created_at DESC NULLS LAST)),
lives AS (
    SELECT *, least(
        (SELECT min(p.sync_id) FROM policies p
         WHERE p.listed = 'articles' AND {_is_later_run("p", "t")} AND {_ARTICLE_RANGE}),
        (SELECT min(v.sync_id) FROM versions v
         WHERE v.article_id = t.article_id AND {_is_later_run("v", "t")})) AS removed_by
    FROM versions t),
final_articles AS (SELECT * EXCLUDE (removed_by) FROM lives WHERE removed_by IS NULL),
delivered_keys AS ({_delivered_rows_sql("article_keys", "'article_keys'")}),
key_purges AS (
    SELECT service_id, sync_id, article_id FROM delivered_keys WHERE sync_id IS NOT NULL
    UNION SELECT p.service_id, p.sync_id, t.article_id
    FROM policies p JOIN lives t ON p.listed = 'article_keys' AND {_is_later_run("p", "t")}
    WHERE (t.removed_by IS NULL OR p.sync_id <= t.removed_by)
      AND {_in_window("p", "t.created_at", "t.modified_at")}),
final_keys AS (
    FROM delivered_keys t
    WHERE NOT EXISTS (FROM key_purges p WHERE p.article_id = t.article_id AND {_is_later_run("p", "t")})
      AND NOT EXISTS (FROM policies p WHERE p.listed = 'article_keys' AND p.mode = 'full'
                                        AND {_is_later_run("p", "t")}))"""

_LATEST_RUNS = """newest AS (
    SELECT service_id, max(sync_id) AS sync_id, arg_max(local_time, sync_id) AS local_time,
           count(*) AS runs
    FROM pending GROUP BY service_id)"""

SYNCED_POS_ITEMS = f"WITH {FINAL_TABLES} SELECT * FROM final_pos"
SYNCED_ARTICLES = f"WITH {FINAL_TABLES} SELECT * FROM final_articles"
SYNCED_ARTICLE_KEYS = f"WITH {FINAL_TABLES} SELECT * FROM final_keys"
SYNCED_BALANCES = f"WITH {FINAL_TABLES} SELECT * FROM final_balances"

SYNC_ROW_COUNTS_SQL = f"""WITH {FINAL_TABLES}, {REPLICATED_ROWS}, {_LATEST_RUNS},
admitted AS (
    SELECT service_id, 'pos_items' AS table_name, count(sync_id) AS n
    FROM delivered_pos GROUP BY ALL
    UNION ALL SELECT service_id, 'articles', count(sync_id)
    FROM ({_delivered_rows_sql("articles", "'articles'")}) GROUP BY ALL
    UNION ALL SELECT service_id, 'article_keys', count(sync_id) FROM delivered_keys GROUP BY ALL
    UNION ALL SELECT service_id, 'period_balances', count(sync_id)
    FROM delivered_balances GROUP BY ALL),
published AS (
    SELECT service_id, 'pos_items' AS table_name, count(*) AS n FROM final_pos GROUP BY ALL
    UNION ALL SELECT service_id, 'articles', count(*) FROM final_articles GROUP BY ALL
    UNION ALL SELECT service_id, 'article_keys', count(*) FROM final_keys GROUP BY ALL
    UNION ALL SELECT service_id, 'period_balances', count(*) FROM final_balances GROUP BY ALL),
inputs AS (
    SELECT service_id, table_name, count(*) - count(sync_id) AS stored_rows,
           count(sync_id) AS landed_rows
    FROM replicated GROUP BY ALL),
state AS (
    SELECT service_id, coalesce(sync_id, last_sync_id) AS last_sync_id
    FROM services LEFT JOIN newest USING (service_id))
SELECT service_id, table_name, stored_rows, landed_rows,
       landed_rows - coalesce(admitted.n, 0) AS refused_rows,
       coalesce(published.n, 0) AS final_rows, last_sync_id
FROM inputs LEFT JOIN admitted USING (service_id, table_name)
LEFT JOIN published USING (service_id, table_name) LEFT JOIN state USING (service_id)"""

WAREHOUSE_AFTER_RESTART_SQL = f"""WITH {FINAL_TABLES}, {_LATEST_RUNS}
SELECT service_id,
       (SELECT count(*) FROM final_pos t WHERE t.service_id = n.service_id) AS pos_rows,
       (SELECT count(*) FROM final_articles t WHERE t.service_id = n.service_id) AS article_rows,
       (SELECT count(*) FROM final_keys t WHERE t.service_id = n.service_id) AS key_rows,
       (SELECT count(*) FROM final_balances t WHERE t.service_id = n.service_id) AS balance_rows,
       {to_money("(SELECT sum(amount) FROM final_pos t WHERE t.service_id = n.service_id)")}
           AS pos_amount,
       runs AS ok_entries,
       CASE WHEN service_id IN (SELECT service_id FROM services) THEN sync_id END AS last_sync_id
FROM newest n"""

PURGE_COUNTS_SQL = f"""WITH {RUNS},
next_run AS (FROM pending QUALIFY sync_id = min(sync_id) OVER (PARTITION BY service_id)),
p AS (FROM next_run JOIN listings USING (sync_id)),
judged AS (
    SELECT t.service_id, 'pos_items' AS table_name, {_POS_RANGE} AS purged
    FROM pos_items t LEFT JOIN p ON p.service_id = t.service_id AND p.listed = 'pos_items'
    WHERE t.sync_id IS NULL
    UNION ALL SELECT t.service_id, 'articles', {_ARTICLE_RANGE}
    FROM articles t LEFT JOIN p ON p.service_id = t.service_id AND p.listed = 'articles'
    WHERE t.sync_id IS NULL
    UNION ALL SELECT t.service_id, 'period_balances', {_BALANCE_RANGE}
    FROM period_balances t LEFT JOIN p ON p.service_id = t.service_id AND p.listed = t.table_name
    WHERE t.sync_id IS NULL
    UNION ALL SELECT t.service_id, 'article_keys', p.mode = 'full' OR EXISTS (
        FROM articles a
        WHERE a.sync_id IS NULL AND a.service_id = t.service_id AND a.article_id = t.article_id
          AND {_in_window("p", "a.created_at", "a.modified_at")})
    FROM article_keys t LEFT JOIN p ON p.service_id = t.service_id AND p.listed = 'article_keys'
    WHERE t.sync_id IS NULL),
wanted AS (
    SELECT service_id, sync_id, run_date,
           unnest(['pos_items', 'articles', 'article_keys', 'period_balances']) AS table_name
    FROM next_run)
SELECT w.service_id, w.table_name, sync_id, run_date,
       count(*) FILTER (WHERE purged) AS purged_rows,
       count(j.service_id) - count(*) FILTER (WHERE purged) AS kept_rows
FROM wanted w LEFT JOIN judged j ON j.service_id = w.service_id AND j.table_name = w.table_name
GROUP BY ALL"""

FINALIZED_STATE_SQL = f"""WITH {RUNS}, {_LATEST_RUNS}
SELECT service_id, coalesce(sync_id, last_sync_id) AS last_sync_id,
       coalesce(local_time, synced_at) AS synced_at,
       coalesce(local_time::DATE, sync_date) AS sync_date, coalesce(runs, 0) AS finalized_runs
FROM services LEFT JOIN newest USING (service_id)"""

SYNCED_SERVICE_REPORTS_SQL = f"""WITH {RUNS}, {_LATEST_RUNS},
wanted AS (
    SELECT service_id, local_time::DATE AS sync_date, unnest(['day', 'month_to_date']) AS report
    FROM newest SEMI JOIN services USING (service_id))
SELECT w.service_id, report, sync_date, count(ticket_id) AS tickets,
       {to_money("sum(net_amount)")} AS net_amount
FROM wanted w LEFT JOIN ticket_headers h ON h.service_id = w.service_id AND sale_date <= sync_date
     AND sale_date >= if(report = 'day', sync_date, date_trunc('month', sync_date))
GROUP BY ALL"""

# In the next two queries, nested CTEs shadow the source tables with post-sync or repaired data.
DATES_AFTER_SYNC_SQL = f"""WITH {FINAL_TABLES}, {_LATEST_RUNS},
loads AS (
    SELECT service_id, sync_id, 'pos_items' AS name FROM delivered_pos
    UNION SELECT service_id, sync_id, 'articles' FROM versions
    UNION SELECT service_id, sync_id, 'article_keys' FROM delivered_keys
    UNION SELECT service_id, sync_id, 'period_balances' FROM delivered_balances),
recorded AS (
    SELECT concat_ws('/', 'landing', service_id, sync_id, name) || '-1.csv' AS file_name,
           synced_at_utc AS loaded_at, NULL AS bytes_loaded
    FROM loads JOIN pending USING (service_id, sync_id)),
advanced AS (
    SELECT s.* REPLACE (coalesce(local_time::DATE, sync_date) AS sync_date)
    FROM services s LEFT JOIN newest USING (service_id))
FROM (
    WITH services AS (FROM advanced), load_history AS (FROM recorded), {STANDARD_LOADS},
    named AS (
        SELECT service_id, max(named_date) FILTER (tag = 'service date') AS service_date,
               max(named_date) FILTER (tag = 'yesterday') AS yesterday,
               max(named_date) FILTER (tag = 'day before yesterday') AS day_before_yesterday
        FROM ({NAMED_PERIODS}) GROUP BY ALL)
    SELECT service_id,
           (SELECT count(DISTINCT sync_id) FROM standard_loads l
            WHERE l.service_id = named.service_id) AS loaded_runs,
           sync_datetime, sync_date, service_date, yesterday, day_before_yesterday,
           year(service_date)::SMALLINT AS service_year,
           month(service_date)::SMALLINT AS service_month
    FROM named JOIN ({SYNC_DATES}) USING (service_id))"""

RECOVERED_ROW_COUNTS_SQL = f"""WITH {RUNS},
broken AS (
    SELECT DISTINCT service_id, 'US/Eastern' AS zone FROM runs
    WHERE service_id IS NOT NULL AND {to_local_time("TIMESTAMP '2020-01-01'", "zone_name")} IS NULL),
new_services AS (
    SELECT service_id, last_sync_id, coalesce(zone, timezone) AS timezone
    FROM services FULL JOIN broken USING (service_id)),
new_stores AS (
    SELECT service_id, coalesce(zone, timezone) AS timezone
    FROM stores LEFT JOIN broken USING (service_id))
SELECT service_id, table_name, unrepaired.refused_rows AS refused_before,
       repaired.refused_rows AS refused_after, repaired.final_rows, repaired.last_sync_id
FROM ({SYNC_ROW_COUNTS_SQL}) AS unrepaired
JOIN (WITH services AS (FROM new_services), stores AS (FROM new_stores) FROM ({SYNC_ROW_COUNTS_SQL}))
    AS repaired USING (service_id, table_name)"""
