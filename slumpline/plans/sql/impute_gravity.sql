-- Specific gravity of each staged material, filled from the catalog at its plant, else from a staged sibling.
WITH cat AS (
    SELECT c.tenant, lower(trim(p.name, ' ' || chr(160))) AS pk, lower(trim(c.item_code, ' ' || chr(160))) AS ck, arg_min_null(c.sg, c.material_id) AS sg
    FROM catalog_materials c JOIN catalog_plants p ON p.plant_id = c.plant_id
    WHERE c.sg >= 0.4
    GROUP BY ALL
),
sib AS (
    SELECT tenant, lower(trim(item_code, ' ' || chr(160))) AS ck, arg_min_null(specific_gravity, seq) AS sg
    FROM staged_materials WHERE specific_gravity >= 0.4 AND item_code IS NOT NULL
    GROUP BY ALL
)
SELECT s.seq,
       CASE WHEN s.specific_gravity >= 0.4 THEN s.specific_gravity ELSE coalesce(c.sg, b.sg) END AS specific_gravity,
       CASE WHEN s.specific_gravity >= 0.4 THEN 'staged' WHEN c.sg IS NOT NULL THEN 'catalog' WHEN b.sg IS NOT NULL THEN 'sibling' ELSE 'none' END AS source
FROM staged_materials s
LEFT JOIN cat c ON c.tenant = s.tenant AND c.pk = lower(trim(s.plant_name, ' ' || chr(160))) AND c.ck = lower(trim(s.item_code, ' ' || chr(160)))
LEFT JOIN sib b ON b.tenant = s.tenant AND b.ck = lower(trim(s.item_code, ' ' || chr(160)))
