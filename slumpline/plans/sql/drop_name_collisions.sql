-- Mix codes that are also material names: a constituent code, a staged item code or a catalog trade name.
WITH codes AS (
    SELECT tenant, lower(trim(mix_code, ' ' || chr(160))) AS mk, arg_min_null(mix_code, seq) AS mix_code
    FROM mix_lines WHERE trim(mix_code, ' ' || chr(160)) <> '' GROUP BY ALL
),
flags AS (
    SELECT c.tenant, c.mix_code,
           EXISTS (SELECT 1 FROM mix_lines l WHERE l.tenant = c.tenant AND lower(trim(l.material_item_code, ' ' || chr(160))) = c.mk) AS as_constituent,
           EXISTS (SELECT 1 FROM staged_materials s WHERE s.tenant = c.tenant AND lower(trim(s.item_code, ' ' || chr(160))) = c.mk) AS as_staged_item,
           EXISTS (SELECT 1 FROM catalog_materials m WHERE m.tenant = c.tenant AND lower(trim(m.trade_name, ' ' || chr(160))) = c.mk) AS as_catalog_name
    FROM codes c
)
SELECT * FROM flags WHERE as_constituent OR as_staged_item OR as_catalog_name
