-- Each (tenant, kind, id) landed once: its lowest record id, numbered per tenant in record id order.
WITH firsts AS (
    SELECT tenant, doc_kind, id, min(record_id) AS record_id
    FROM xml_items
    GROUP BY tenant, doc_kind, id
)
SELECT tenant, doc_kind, id, record_id,
       row_number() OVER (PARTITION BY tenant ORDER BY record_id) AS landed_seq
FROM firsts
