-- Staged materials that may be loaded: first qualifying row per tenant, plant, family and item code.
WITH RECURSIVE type_walk(start_id, cur, depth, seen) AS (
    SELECT type_id, type_id, 0, [type_id] FROM material_types
    UNION ALL
    SELECT w.start_id, t.parent_id, w.depth + 1, list_append(w.seen, t.parent_id)
    FROM type_walk w JOIN material_types t ON t.type_id = w.cur
    WHERE NOT (w.cur BETWEEN 1 AND 5) AND t.parent_id IS NOT NULL
      AND t.parent_id IN (SELECT type_id FROM material_types) AND NOT list_contains(w.seen, t.parent_id)
),
type_family AS (
    SELECT m.type_id, lower(trim(m.name, ' ' || chr(160))) AS type_key,
           (SELECT w.cur FROM type_walk w WHERE w.start_id = m.type_id AND w.cur BETWEEN 1 AND 5 ORDER BY w.depth LIMIT 1) AS family_id
    FROM material_types m
),
staged AS (
    SELECT *,
           lower(trim(plant_name, ' ' || chr(160))) AS pk,
           lower(trim(item_code, ' ' || chr(160))) AS ck,
           CASE lower(trim(family_material_type_name, ' ' || chr(160)))
               WHEN 'aggregate' THEN 1 WHEN 'cement' THEN 2 WHEN 'admixture & fiber' THEN 3
               WHEN 'mineral' THEN 4 WHEN 'water' THEN 5 END AS fam
    FROM staged_materials
),
site_names AS (
    SELECT DISTINCT tenant, lower(trim(name, ' ' || chr(160))) AS pk FROM catalog_plants
),
qualifying AS (
    SELECT s.* FROM staged s
    WHERE (s.pk = 'all' OR EXISTS (SELECT 1 FROM site_names n WHERE n.tenant = s.tenant AND n.pk = s.pk))
      AND coalesce(trim(s.trade_name, ' ' || chr(160)), '') <> ''
      AND coalesce(s.ck, '') <> ''
      AND s.specific_gravity >= 0.01
      AND EXISTS (SELECT 1 FROM type_family f WHERE f.type_key = lower(trim(s.material_type_name, ' ' || chr(160))) AND f.family_id = s.fam)
),
selected AS (
    SELECT * FROM (
        SELECT q.*, row_number() OVER (PARTITION BY tenant, pk, fam, ck ORDER BY seq) AS rn FROM qualifying q
    ) WHERE rn = 1
)
SELECT seq, CAST(fam AS BIGINT) AS family_id FROM selected
