-- Staged material rows shredded from nested XML material items (first record of each item), new keys only.
WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant, doc_kind, id ORDER BY record_id) AS rn FROM xml_items WHERE doc_kind = 'material'
    ) WHERE rn = 1
),
locs AS (
    SELECT tenant, id, code, description, category_code, uom, unnest(locations) AS loc FROM firsts
),
plant_names AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS ck, arg_min_null(name, plant_id) AS plant_name FROM catalog_plants GROUP BY ALL
),
rows AS (
    SELECT l.tenant, l.id, l.loc.location_code AS location_code, p.plant_name,
           trim(l.code, ' ' || chr(160)) AS item_code,
           CASE WHEN trim(l.description, ' ' || chr(160)) <> '' THEN trim(l.description, ' ' || chr(160)) ELSE trim(l.code, ' ' || chr(160)) END AS trade_name,
           CASE upper(trim(l.category_code, ' ' || chr(160))) WHEN 'AGG' THEN 'Aggregate' WHEN 'CEM' THEN 'Cement' WHEN 'ADMX' THEN 'Admixture & Fiber'
                WHEN 'MIN' THEN 'Mineral' WHEN 'H2O' THEN 'Water' END AS family_material_type_name,
           CASE WHEN l.loc.specific_gravity >= 0.4 THEN l.loc.specific_gravity END AS specific_gravity,
           l.loc.standard_cost AS cost, l.uom.purchase_unit AS cost_unit_name, l.loc.moisture_percent AS moisture_pct,
           l.loc.prices[1] AS price1, l.loc.prices[2] AS price2, l.loc.prices[3] AS price3
    FROM locs l LEFT JOIN plant_names p ON p.tenant = l.tenant AND p.ck = lower(trim(l.loc.location_code, ' ' || chr(160)))
)
SELECT r.* FROM rows r
WHERE NOT EXISTS (
    SELECT 1 FROM staged_materials s
    WHERE s.tenant = r.tenant AND lower(trim(s.plant_name, ' ' || chr(160))) = lower(trim(r.plant_name, ' ' || chr(160))) AND lower(trim(s.item_code, ' ' || chr(160))) = lower(trim(r.item_code, ' ' || chr(160)))
)
