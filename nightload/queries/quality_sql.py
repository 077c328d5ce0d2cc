"""DuckDB SQL for the results in ``quality``."""

from nightload.queries.common_sql import normalise_text, to_money

BROKEN_KEYS = """WITH keyed AS (
    SELECT 'ticket_lines' AS table_name, ticket_id::VARCHAR AS key1, line_no::VARCHAR AS key2
    FROM ticket_lines
    UNION ALL SELECT 'ticket_headers', service_id, folio FROM ticket_headers WHERE folio IS NOT NULL
    UNION ALL SELECT 'articles', service_id, article_id::VARCHAR FROM articles
    WHERE sync_id IS NULL)
SELECT *, if(key1 IS NULL OR key2 IS NULL, 'null_key', 'duplicate') AS problem,
       count(*) AS row_count
FROM keyed GROUP BY ALL HAVING count(*) > 1 OR problem = 'null_key'"""

ORPHANS = """SELECT *, count(*) AS orphans FROM (
    SELECT 'article_keys' AS child_table, service_id, article_id AS parent_id
    FROM article_keys ANTI JOIN (FROM articles WHERE sync_id IS NULL) USING (service_id, article_id)
    WHERE sync_id IS NULL
    UNION ALL SELECT 'ticket_lines', NULL, ticket_id
    FROM ticket_lines ANTI JOIN ticket_headers USING (ticket_id)
    UNION ALL SELECT 'run_tables', NULL, sync_id
    FROM run_tables ANTI JOIN sync_runs USING (sync_id))
GROUP BY ALL"""

UNRECONCILED_DOCUMENTS = f"""WITH summed AS (
    SELECT ticket_id, service_id, count(line_id) AS line_count, h.net_amount AS header_amount,
           {to_money("sum(l.net_amount)")} AS lines_amount
    FROM ticket_headers h LEFT JOIN ticket_lines l USING (ticket_id) GROUP BY ALL)
SELECT ticket_id, service_id,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN header_amount IS NULL THEN 'no_amount'
            WHEN header_amount <> lines_amount THEN 'mismatch' END AS problem,
       line_count, header_amount, lines_amount
FROM summed WHERE problem IS NOT NULL"""


def labels_sql(kind: str) -> str:
    return f"""(SELECT *, {normalise_text("code")} AS folded FROM code_map WHERE {normalise_text("kind")} = '{kind}'
                QUALIFY row_number() OVER (PARTITION BY folded ORDER BY map_id) = 1)"""


PAYMENT_LABELS = f"""SELECT ticket_id, payment_method, map_id IS NOT NULL AS mapped, label1, label2,
       sort_order
FROM ticket_headers LEFT JOIN {labels_sql("payment")} ON folded = {normalise_text("payment_method")}"""

UNMAPPED_CODES = f"""WITH used AS (
    SELECT 'category' AS kind, category AS code, service_id FROM pos_items
    UNION ALL SELECT 'line', product_line, service_id FROM articles
    UNION ALL SELECT 'unit', sale_unit, service_id FROM articles
    UNION ALL SELECT 'payment', payment_method, service_id FROM ticket_headers)
SELECT kind, code, count(*) AS row_count, count(DISTINCT service_id) AS services
FROM used u WHERE trim(code, ' ') <> '' AND NOT EXISTS (
    FROM code_map m WHERE {normalise_text("m.kind")} = u.kind AND {normalise_text("m.code")} = {normalise_text("u.code")})
GROUP BY ALL"""

RESOLVED_ARTICLE_CODES = f"""WITH keys AS (
    SELECT DISTINCT service_id, {normalise_text("key_code")} AS folded, article_id FROM article_keys
    WHERE sync_id IS NULL AND article_id IS NOT NULL AND trim(key_code, ' ') <> '')
SELECT line_id, article_code, count(k.article_id) AS matched_articles,
       min(k.article_id) AS resolved_article_id,
       bool_or(k.article_id = l.article_id) IS TRUE AS agrees
FROM ticket_lines l LEFT JOIN ticket_headers h USING (ticket_id)
LEFT JOIN keys k ON k.service_id = h.service_id AND k.folded = {normalise_text("article_code")}
GROUP BY ALL"""

CHAIN_ROOTS = """WITH RECURSIVE chains AS (
    SELECT ticket_id, ticket_id AS root_ticket_id, 0 AS depth,
           if(origin_ticket_id IS NULL, 'complete', 'dangling') AS chain_state
    FROM ticket_headers h
    WHERE NOT EXISTS (FROM ticket_headers o WHERE o.ticket_id = h.origin_ticket_id)
    UNION ALL SELECT h.ticket_id, root_ticket_id, depth + 1, chain_state
    FROM chains c JOIN ticket_headers h ON h.origin_ticket_id = c.ticket_id)
SELECT ticket_id, root_ticket_id, depth, coalesce(chain_state, 'loop') AS chain_state
FROM ticket_headers LEFT JOIN chains USING (ticket_id)"""

ARTICLE_GROUPS = """WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY service_id, article_id) AS article
    FROM article_keys WHERE sync_id IS NULL AND article_id IS NOT NULL),
nodes AS (SELECT DISTINCT article, service_id, article_id FROM numbered),
barcodes AS (
    SELECT DISTINCT article, trim(key_code, ' ') AS code FROM numbered
    WHERE key_role = 'barcode' AND NOT regexp_full_match(trim(key_code, ' '), '0*')),
spokes AS (SELECT article, min(article) OVER (PARTITION BY code) AS hub FROM barcodes),
links AS (SELECT article AS a, hub AS b FROM spokes UNION SELECT hub, article FROM spokes),
reach AS (
    SELECT article AS origin, article FROM nodes
    UNION SELECT origin, b FROM reach JOIN links ON a = article WHERE b > origin),
lowest AS (SELECT article, min(origin) AS origin FROM reach GROUP BY article)
SELECT n.service_id, n.article_id, g.service_id AS group_service_id,
       g.article_id AS group_article_id, count(*) OVER (PARTITION BY origin) AS group_size
FROM lowest JOIN nodes n USING (article) JOIN nodes g ON g.article = origin"""
