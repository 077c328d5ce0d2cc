"""DuckDB SQL fragments shared by the reference queries.

The SQL is kept as direct as possible and uses correlated subqueries where the Spark jobs use
aggregations, so the two implementations are unlikely to share a bug.
"""


def normalise_text(text: str) -> str:
    return f"lower(strip_accents(rtrim({text}, ' ')))"


def trim_to_null(text: str) -> str:
    return f"nullif(trim({text}, ' '), '')"


def to_money(amount: str) -> str:
    return f"coalesce({amount}, 0)::DECIMAL(28,2)"


def to_local_time(utc: str, zone: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({zone}, '[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)')
        THEN {utc} + to_minutes(({zone}[1] || '1')::INT
                                * ({zone}[2:3]::INT * 60 + {zone}[5:6]::INT))
        WHEN {zone} IN (SELECT name FROM pg_timezone_names() WHERE name NOT LIKE 'SystemV/%'
                        AND (length(name) <> 3 OR regexp_matches(name,
                             'CET|EET|EST|GMT|HST|MET|MST|PRC|ROC|ROK|UCT|UTC|WET')))
        THEN timezone({zone}, timezone('UTC', {utc})) END"""


def date_override(tag: str) -> str:
    predicate = (
        f"{normalise_text('o.tag')} = '{tag.lower()}' AND o.custom_date IS NOT NULL"
    )
    return f"[o.custom_date FOR o IN date_overrides IF {predicate}][1]::DATE"


def is_working_day(day: str) -> str:
    return f"""CASE WHEN len(business_days) > 0
        THEN list_contains([e.weekday FOR e IN business_days IF e.is_business], isodow({day}))
        ELSE isodow({day}) <= 5 END"""


def working_day_before(day: str) -> str:
    """Return SQL for the previous working day.

    Working days repeat weekly, so a seven-day lookback is sufficient.
    """
    return f"""(SELECT max(earlier) FROM (
        SELECT least({day}, DATE '2022-01-01') - back::INT AS earlier FROM range(1, 8) AS t(back))
        WHERE {day} IS NOT NULL AND earlier >= DATE '2011-01-01' AND {is_working_day("earlier")})"""


def in_date_range(start_date: str, end_date: str, *timestamps: str) -> str:
    predicate = " OR ".join(
        f"{ts}::DATE BETWEEN {start_date} AND {end_date}" for ts in timestamps
    )
    return f"coalesce({predicate}, false)"


SERVICE_DATE = f"""coalesce({date_override("serviceDate")}, sync_date
    + (coalesce({normalise_text("service_day")}, '') IN ('', 'tomorrow'))::INT)"""

MODE = f"""CASE WHEN trim(comment1, ' ') = '-1' THEN 'full'
    WHEN {normalise_text("comment2")} = 'last year + ytd' THEN 'year'
    WHEN {normalise_text("comment2")} = 'last month + mtd' THEN 'month'
    WHEN regexp_full_match(trim(comment1, ' '), '0*[1-9][0-9]{{0,4}}') THEN 'window'
    ELSE 'none' END"""

ZONES = f"""zones AS (
    SELECT coalesce(sv.service_id, st.service_id) AS service_id, sv.last_sync_id,
           CASE WHEN {trim_to_null("st.timezone")} IS NOT NULL THEN 'store'
                WHEN {trim_to_null("sv.timezone")} IS NOT NULL THEN 'service'
                WHEN sv.service_id IS NOT NULL THEN 'default' END AS zone_source,
           CASE zone_source WHEN 'store' THEN trim(st.timezone, ' ')
                            WHEN 'service' THEN trim(sv.timezone, ' ')
                            WHEN 'default' THEN 'US/Eastern' END AS zone_name
    FROM services sv FULL JOIN stores st ON sv.service_id = st.service_id)"""

RUNS = f"""{ZONES},
timed AS (
    SELECT *, {to_local_time("synced_at_utc", "zone_name")} AS local_time
    FROM sync_runs LEFT JOIN zones USING (service_id)),
runs AS (SELECT *, local_time::DATE AS run_date FROM timed),
pending AS (
    SELECT * FROM runs
    WHERE run_date IS NOT NULL AND (last_sync_id IS NULL OR last_sync_id < sync_id)),
listings AS (
    SELECT sync_id, lower(trim(table_name, ' ')) AS listed, {MODE} AS mode,
           CASE WHEN mode = 'window' THEN trim(comment1, ' ')::INT END AS days
    FROM run_tables
    QUALIFY row_number() OVER (PARTITION BY sync_id, listed ORDER BY row_id) = 1),
policies AS (SELECT * FROM pending JOIN listings USING (sync_id))"""

REPLICATED_ROWS = """replicated AS (
    SELECT service_id, sync_id, 'pos_items' AS table_name FROM pos_items
    UNION ALL SELECT service_id, sync_id, 'articles' FROM articles
    UNION ALL SELECT service_id, sync_id, 'article_keys' FROM article_keys
    UNION ALL SELECT service_id, sync_id, 'period_balances' FROM period_balances)"""

STANDARD_LOADS = r"""standard_loads AS (
    SELECT file_name, loaded_at, bytes_loaded, part.service AS service_id,
           try_cast(part.run AS BIGINT) AS sync_id, lower(trim(part.name, ' ')) AS table_name
    FROM (SELECT *, regexp_extract(file_name,
                                   '^landing/([^/]+)/([0-9]{1,18})/([^/]+)-[0-9]+\.csv$',
                                   ['service', 'run', 'name']) AS part
          FROM load_history)
    WHERE part.run <> '')"""
