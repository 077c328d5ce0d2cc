"""DuckDB SQL for the results in ``refresh``."""

from nightload.queries.common_sql import RUNS, in_date_range

FULLY_REFRESHED_ARTICLES = f"""WITH {RUNS}
SELECT * FROM articles a WHERE sync_id IS NOT DISTINCT FROM (
    SELECT max(sync_id) FROM policies p
    WHERE p.service_id = a.service_id AND listed = 'articles' AND mode = 'full')"""

UPSERTED_ARTICLE_KEYS = """WITH winners AS (
    FROM article_keys WHERE sync_id IS NOT NULL AND article_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY service_id, article_id, key_id
        ORDER BY sync_id DESC, key_code DESC NULLS LAST, key_role DESC NULLS LAST))
SELECT * FROM winners
UNION ALL SELECT * FROM article_keys ANTI JOIN winners USING (service_id, article_id, key_id)
WHERE sync_id IS NULL"""

ARTICLES_OUTSIDE_WINDOW = f"""SELECT * EXCLUDE (sync_id) FROM articles a
WHERE sync_id IS NULL AND NOT EXISTS (
    FROM services s WHERE s.service_id = a.service_id AND CASE WHEN num_days BETWEEN 1 AND 99999
    THEN {in_date_range("sync_date - num_days", "sync_date", "created_at", "modified_at")} END)"""

KEYS_OF_UNCHANGED_ARTICLES = f"""SELECT * EXCLUDE (sync_id) FROM article_keys k
WHERE sync_id IS NULL AND NOT EXISTS (
    FROM articles a JOIN services USING (service_id)
    WHERE a.sync_id IS NULL AND a.service_id = k.service_id AND a.article_id = k.article_id
      AND {in_date_range("sync_date - 5", "sync_date", "created_at", "modified_at")})"""

BALANCES_BEFORE_LAST_YEAR = """SELECT service_id, account_id, period_year, period_month, amount
FROM period_balances LEFT JOIN services USING (service_id)
WHERE sync_id IS NULL AND table_name = 'ledger_balances'
  AND (period_year >= year(sync_date) - 1) IS NOT TRUE"""

BALANCES_OUTSIDE_LAST_MONTHS = """SELECT service_id, account_id, period_year, period_month, amount,
       (month(sync_date) = 1 AND period_month = 12 AND period_year = year(sync_date) - 1) IS TRUE
           AS purged_if_wrapped
FROM period_balances LEFT JOIN services USING (service_id)
WHERE sync_id IS NULL AND table_name = 'stock_balances'
  AND (period_year = year(sync_date)
       AND period_month IN (month(sync_date) - 1, month(sync_date))) IS NOT TRUE"""

ARTICLE_ARRIVALS = f"""WITH {RUNS}
SELECT service_id, sync_id, article_id, created_at, modified_at, run_date,
       CASE WHEN run_date IS NULL THEN 'no_run'
            WHEN created_at IS NULL AND modified_at IS NULL THEN 'undated'
            WHEN {in_date_range("run_date - 5", "run_date", "created_at", "modified_at")}
            THEN 'in_window'
            WHEN created_at::DATE > run_date OR modified_at::DATE > run_date THEN 'future'
            ELSE 'late' END AS arrival
FROM articles LEFT JOIN runs USING (service_id, sync_id) WHERE sync_id IS NOT NULL"""
