"""DuckDB reference SQL for the queries in ``reports``."""

from nightload.queries.calendars_sql import (
    LAST_WORKING_DAYS,
    NAMED_PERIODS,
    SERVICE_DATES,
    SYNC_DATES,
)
from nightload.queries.common_sql import (
    SERVICE_DATE,
    normalise_text,
    to_money,
    date_override,
    trim_to_null,
)
from nightload.queries.quality_sql import labels_sql
from nightload.queries.sync_sql import FINAL_TABLES


def _revenue_on(day: str) -> str:
    revenue_sql = f"""(SELECT sum(amount) FROM pos_items p
                 WHERE p.service_id = s.service_id AND sync_id IS NULL AND sale_date = {day})"""
    return f"CASE WHEN {day} IS NOT NULL THEN {to_money(revenue_sql)} END"


def _sales_where(condition: str) -> str:
    return to_money(
        f"sum(net_amount) FILTER (WHERE doc_status IS DISTINCT FROM 'C' AND {condition})"
    )


DAILY_SALES = f"""WITH {FINAL_TABLES}
SELECT service_id, sale_date, coalesce(label1, 'unmapped') AS category_label,
       count(*) AS item_rows, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       {to_money("sum(amount)")} AS amount, count(DISTINCT check_no) AS checks
FROM final_pos LEFT JOIN {labels_sql("category")} ON folded = {normalise_text("category")} GROUP BY ALL"""

WORKING_DAY_REVENUE = f"""WITH {LAST_WORKING_DAYS}
SELECT *, yesterday_amount::DOUBLE / nullif(day_before_amount, 0)::DOUBLE AS change_ratio
FROM (SELECT service_id, yesterday, day_before, {_revenue_on("yesterday")} AS yesterday_amount,
             {_revenue_on("day_before")} AS day_before_amount
      FROM last_working_days s)"""

PERIOD_TOTALS = f"""SELECT service_id, as_of,
       {_sales_where("date_diff('month', sale_date, as_of) = 0 AND sale_date <= as_of")}
           AS month_to_date,
       {_sales_where("date_diff('month', sale_date, as_of) = 1")} AS last_month,
       {_sales_where("year(sale_date) = year(as_of) AND sale_date <= as_of")} AS year_to_date,
       {_sales_where("year(sale_date) = year(as_of) - 1")} AS last_year
FROM ticket_headers JOIN (SELECT service_id, {SERVICE_DATE} AS as_of FROM services)
     USING (service_id)
WHERE as_of IS NOT NULL GROUP BY ALL"""

MONTHLY_ROLLUP = f"""WITH counted AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, service_id, net_amount,
           coalesce({trim_to_null("st.group_name")}, {trim_to_null("sv.group_name")}, 'ungrouped')
               AS group_name
    FROM ticket_headers LEFT JOIN services sv USING (service_id)
    LEFT JOIN stores st USING (service_id)
    WHERE sale_date IS NOT NULL AND doc_status IS DISTINCT FROM 'C')
SELECT CASE grouping(sale_month, group_name, service_id) WHEN 0 THEN 'service' WHEN 1 THEN 'group'
            WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       sale_month, group_name, service_id, count(*) AS tickets,
       {to_money("sum(net_amount)")} AS net_amount, count(DISTINCT service_id) AS services
FROM counted GROUP BY ROLLUP (sale_month, group_name, service_id) HAVING count(*) > 0"""

AGED_DOCUMENTS = f"""SELECT service_id,
       CASE WHEN sale_date IS NULL THEN 'undated' WHEN sale_date > aging_date THEN 'future'
            WHEN aging_date - sale_date > 90 THEN '91+'
            WHEN aging_date - sale_date > 60 THEN '61-90'
            WHEN aging_date - sale_date > 30 THEN '31-60' ELSE '0-30' END AS age_band,
       aging_date, count(*) AS tickets,
       {to_money("coalesce(sum(net_amount), 0) + coalesce(sum(tax_amount), 0)")} AS open_amount
FROM ticket_headers JOIN (
    SELECT service_id, coalesce({date_override("agingDate")}, sync_date) AS aging_date FROM services
) USING (service_id)
WHERE doc_status = 'P' AND aging_date IS NOT NULL GROUP BY ALL"""

BEST_SELLERS = f"""WITH sold AS (
    SELECT service_id, article_id, coalesce(sum(units), 0)::DECIMAL(28,5) AS units,
           {to_money("sum(l.net_amount)")} AS net_amount
    FROM ticket_lines l JOIN ticket_headers USING (ticket_id)
    WHERE article_id IS NOT NULL AND doc_status IS DISTINCT FROM 'C' GROUP BY ALL),
named AS (
    FROM articles WHERE sync_id IS NULL QUALIFY 1 = row_number() OVER (
        PARTITION BY service_id, article_id
        ORDER BY modified_at DESC NULLS LAST, article_name DESC NULLS LAST))
SELECT service_id,
       (row_number() OVER (PARTITION BY service_id ORDER BY net_amount DESC, article_id))::INT
           AS sales_rank,
       article_id, article_name, units, net_amount
FROM sold LEFT JOIN named USING (service_id, article_id) QUALIFY sales_rank <= 10"""

CLOSING_BALANCES = f"""WITH {FINAL_TABLES},
moved AS (
    SELECT service_id, table_name, account_id, amount, CASE
        WHEN period_year BETWEEN 2011 AND 2021 AND period_month BETWEEN 1 AND 12
        THEN make_date(period_year, period_month, 1) END AS month
    FROM final_balances),
months AS (
    SELECT service_id, table_name, account_id,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM moved GROUP BY service_id, table_name, account_id),
filled AS (
    SELECT service_id, table_name, account_id, year(month)::INT AS period_year,
           month(month)::INT AS period_month, {to_money("sum(amount)")} AS movement
    FROM months LEFT JOIN moved USING (service_id, table_name, account_id, month) GROUP BY ALL)
SELECT *, sum(movement) OVER (PARTITION BY service_id, table_name, account_id
                              ORDER BY period_year, period_month) AS closing_balance
FROM filled"""

PRICE_HISTORY = """WITH prices AS (
    SELECT service_id, article_id, coalesce(modified_at, created_at) AS valid_from, list_price
    FROM articles WHERE valid_from IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY service_id, article_id, valid_from
                                   ORDER BY sync_id DESC NULLS LAST, list_price DESC NULLS LAST)),
changes AS (
    FROM prices WINDOW w AS (PARTITION BY service_id, article_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR list_price IS DISTINCT FROM lag(list_price) OVER w)
SELECT service_id, article_id, (row_number() OVER w)::INT AS version_no, list_price, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY service_id, article_id ORDER BY valid_from)"""

LAST_WORKING_DAYS_DOCUMENTS = f"""SELECT service_id, sync_date AS loaded_on,
       service_date AS business_date, tag, sale_date, count(ticket_id) AS tickets,
       {to_money("sum(net_amount)")} AS net_amount
FROM (SELECT *, named_date AS sale_date FROM ({NAMED_PERIODS}) WHERE tag <> 'service date')
JOIN ({SYNC_DATES}) USING (service_id) JOIN ({SERVICE_DATES}) USING (service_id)
LEFT JOIN ticket_headers USING (service_id, sale_date) GROUP BY ALL"""
