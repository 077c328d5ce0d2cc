"""DuckDB SQL for the results in ``layouts`` that are independent of bucket assignment."""

from nightload.queries.common_sql import to_money
from nightload.queries.sync_sql import FINAL_TABLES

TILL_ROWS_PER_SERVICE = f"""WITH {FINAL_TABLES},
both_states AS (
    SELECT service_id, false AS final, NULL AS amount FROM pos_items WHERE sync_id IS NULL
    UNION ALL SELECT service_id, true, amount FROM final_pos)
SELECT service_id, count(*) FILTER (NOT final) AS stored_rows,
       count(*) FILTER (final) AS final_rows, {to_money("sum(amount)")} AS amount
FROM both_states GROUP BY ALL"""
