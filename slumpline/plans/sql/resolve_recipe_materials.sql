-- Per batch plant and item code, the material recipes use: highest usable material id at the plant, else at its yard.
WITH usable AS (
    SELECT tenant, plant_id, material_id, lower(trim(item_code, ' ' || chr(160))) AS k, trim(item_code, ' ' || chr(160)) AS code
    FROM catalog_materials
    WHERE NOT inactive AND allowed_in_recipes AND trim(item_code, ' ' || chr(160)) <> ''
),
plants AS (SELECT tenant, plant_id, yard_id FROM catalog_plants WHERE kind = 'plant'),
cand AS (
    SELECT p.tenant, p.plant_id, u.k, u.code, u.material_id, false AS from_yard FROM plants p JOIN usable u ON u.tenant = p.tenant AND u.plant_id = p.plant_id
    UNION ALL
    SELECT p.tenant, p.plant_id, u.k, u.code, u.material_id, true AS from_yard FROM plants p JOIN usable u ON u.tenant = p.tenant AND u.plant_id = p.yard_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant, plant_id, k ORDER BY from_yard, material_id DESC) AS rn FROM cand
)
SELECT tenant, plant_id, code AS item_code, material_id, from_yard FROM ranked WHERE rn = 1
