"""DuckDB reference SQL for the queries in ``calendars``."""

from nightload.queries.common_sql import (
    SERVICE_DATE,
    to_local_time,
    date_override,
    working_day_before,
    is_working_day,
)

_MONTH_NAMES = """['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
              'Septiembre', 'Octubre', 'Noviembre', 'Diciembre']"""
_DAY_NAMES = (
    "['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']"
)

DAY_DIMENSION = f"""WITH span AS (
    SELECT make_date(least(min(year(sale_date)), 2011), 1, 1) AS first_day,
           make_date(greatest(max(year(sale_date)), 2021), 12, 31) AS last_day
    FROM ticket_headers)
SELECT day, year(day)::SMALLINT AS year, month(day)::SMALLINT AS month,
       day(day)::SMALLINT AS day_of_month, week(day)::SMALLINT AS iso_week,
       quarter(day)::SMALLINT AS quarter, isodow(day)::SMALLINT AS weekday,
       {_MONTH_NAMES}[month(day)] AS month_name, month_name[:3] AS month_abbr,
       {_DAY_NAMES}[isodow(day)] AS day_name, day_name[:3] AS day_abbr
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM span)"""

MONTH_DIMENSION = f"""SELECT row_number() OVER (ORDER BY day) AS id, year, month, month_name,
       month_abbr, NULL::VARCHAR AS control
FROM ({DAY_DIMENSION}) WHERE day_of_month = 1"""

BUSINESS_CALENDAR = f"""WITH days AS (
    SELECT service_id, business_days,
           unnest(generate_series(make_date(year(sync_date), 1, 1),
                                  make_date(year(sync_date), 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM services),
flagged AS (
    SELECT service_id, day, isodow(day)::SMALLINT AS weekday, {is_working_day("day")} AS is_business
    FROM days)
SELECT *, (sum(is_business::INT) OVER (PARTITION BY service_id, month(day) ORDER BY day))::INT
              AS business_day_no
FROM flagged"""

SEEDED_WORKING_DAYS = """SELECT service_id, entry.weekday, entry.is_business, false AS seeded
FROM (SELECT service_id, unnest(business_days) AS entry FROM services)
UNION ALL SELECT service_id, weekday::SMALLINT, weekday <= 5, true
FROM (SELECT service_id, unnest(range(1, 8)) AS weekday FROM services
      WHERE coalesce(len(business_days), 0) = 0)"""

DOCUMENT_DATE_ATTRIBUTES = f"""SELECT ticket_id, year(sale_date)::INT AS year,
       month(sale_date)::INT AS month, day(sale_date)::INT AS day_of_month,
       quarter(sale_date)::INT AS quarter, week(sale_date)::INT AS iso_week,
       isodow(sale_date)::INT AS weekday,
       {_MONTH_NAMES}[month(sale_date)] AS month_name_es, month_name_es[:3] AS month_abbr_es,
       {_DAY_NAMES}[isodow(sale_date)] AS day_name_es, day_name_es[:3] AS day_abbr_es,
       monthname(sale_date) AS month_name_en, dayname(sale_date) AS day_name_en,
       sale_date - 5 AS window_start, sale_date + 1 AS next_day,
       (created_at::DATE - sale_date)::INT AS entry_lag_days
FROM ticket_headers"""

DOCUMENT_WORKING_DAYS = f"""WITH anchored AS (
    SELECT ticket_id, coalesce(sale_date, sync_date) AS anchor, business_days
    FROM ticket_headers LEFT JOIN services USING (service_id)),
stepped AS (SELECT *, {working_day_before("anchor")} AS yesterday FROM anchored)
SELECT ticket_id, anchor, yesterday, {working_day_before("yesterday")} AS day_before_yesterday
FROM stepped"""

SYNC_DATES = f"""WITH loaded AS (
    SELECT *, coalesce(timezone, 'US/Eastern') AS zone_name,
           (SELECT max(loaded_at) FROM load_history WHERE contains(file_name, service_id))
               AS last_load_utc
    FROM services),
timed AS (SELECT *, {to_local_time("last_load_utc", "zone_name")} AS sync_datetime FROM loaded)
SELECT service_id, last_load_utc, sync_datetime,
       coalesce({date_override("syncDate")}, sync_datetime::DATE) AS sync_date
FROM timed"""

SERVICE_DATES = f"""SELECT service_id, {SERVICE_DATE} AS service_date,
       {date_override("serviceDate")} IS NOT NULL AS overridden
FROM services"""

LAST_WORKING_DAYS = f"""stepped AS (
    SELECT *, {working_day_before("sync_date")} AS yesterday FROM services),
last_working_days AS (SELECT *, {working_day_before("yesterday")} AS day_before FROM stepped)"""

NAMED_PERIODS = f"""WITH {LAST_WORKING_DAYS}
SELECT *, year(named_date)::SMALLINT AS named_year, month(named_date)::SMALLINT AS named_month
FROM (SELECT service_id, unnest(['service date', 'yesterday', 'day before yesterday']) AS tag,
             unnest([{SERVICE_DATE}, yesterday, day_before]) AS named_date
      FROM last_working_days)"""
