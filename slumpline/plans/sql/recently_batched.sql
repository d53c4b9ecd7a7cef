-- Items weighed on batch tickets dated on or after 2026-01-01, with the category of their first staged row.
WITH lines AS (
    SELECT tenant,
           trim(const_prod_code, ' ' || chr(160)) AS code,
           lower(trim(const_prod_code, ' ' || chr(160))) AS k,
           order_date, order_code, tkt_code, tkt_date
    FROM tickets
    WHERE tkt_date >= TIMESTAMP '2026-01-01 00:00:00'
      AND trim(const_prod_code, ' ' || chr(160)) <> ''
),
per_item AS (
    SELECT tenant, k,
           count(DISTINCT (order_date, order_code, tkt_code)) AS tickets,
           min(tkt_date) AS first_batched,
           max(tkt_date) AS last_batched,
           min(code) AS item_code
    FROM lines
    GROUP BY tenant, k
),
cats AS (
    SELECT tenant, lower(trim(item_code, ' ' || chr(160))) AS k,
           first(item_category_name ORDER BY seq) AS category
    FROM staged_materials
    WHERE trim(item_code, ' ' || chr(160)) <> ''
    GROUP BY tenant, k
)
SELECT p.tenant, p.item_code, p.tickets, p.first_batched, p.last_batched, c.category
FROM per_item p LEFT JOIN cats c ON c.tenant = p.tenant AND c.k = p.k
