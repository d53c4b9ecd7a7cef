-- Active catalog admixtures whose item code no recipe of their tenant uses.
WITH used AS (
    SELECT DISTINCT c.tenant, lower(trim(c.item_code, ' ' || chr(160))) AS k
    FROM catalog_recipes r JOIN catalog_materials c ON c.material_id = r.material_id
)
SELECT a.material_id
FROM catalog_materials a
WHERE a.family_id = 3 AND NOT a.inactive
  AND NOT EXISTS (SELECT 1 FROM used u WHERE u.tenant = a.tenant AND u.k = lower(trim(a.item_code, ' ' || chr(160))))
