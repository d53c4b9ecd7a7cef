-- Repeated material keys, and item codes or trade names with several partners, in staged materials.
WITH n AS (
    SELECT seq, tenant,
           nullif(lower(trim(plant_name, ' ' || chr(160))), '') AS p,
           nullif(lower(trim(family_material_type_name, ' ' || chr(160))), '') AS f,
           nullif(lower(trim(trade_name, ' ' || chr(160))), '') AS t,
           nullif(lower(trim(item_code, ' ' || chr(160))), '') AS c
    FROM staged_materials
)
SELECT tenant, 'plant_family_name' AS kind, p || ' | ' || f || ' | ' || t AS key_text, count(*) AS n, min(seq) AS first_seq
FROM n WHERE p IS NOT NULL AND f IS NOT NULL AND t IS NOT NULL GROUP BY tenant, p, f, t HAVING count(*) > 1
UNION ALL
SELECT tenant, 'plant_name', p || ' | ' || t, count(*), min(seq)
FROM n WHERE p IS NOT NULL AND t IS NOT NULL GROUP BY tenant, p, t HAVING count(*) > 1
UNION ALL
SELECT tenant, 'plant_code', p || ' | ' || c, count(*), min(seq)
FROM n WHERE p IS NOT NULL AND c IS NOT NULL GROUP BY tenant, p, c HAVING count(*) > 1
UNION ALL
SELECT tenant, 'code_names', c, count(DISTINCT t), min(seq)
FROM n WHERE c IS NOT NULL AND t IS NOT NULL GROUP BY tenant, c HAVING count(DISTINCT t) > 1
UNION ALL
SELECT tenant, 'name_codes', t, count(DISTINCT c), min(seq)
FROM n WHERE c IS NOT NULL AND t IS NOT NULL GROUP BY tenant, t HAVING count(DISTINCT c) > 1
