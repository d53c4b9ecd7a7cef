-- Gap-free codes for newly placed materials: family letter, load date 2026-12-31 as yyMMdd, five-digit counter.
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
),
settings AS (SELECT tenant, coalesce(use_yards, false) AS use_yards FROM tenant_settings),
named_site AS (
    SELECT tenant, lower(trim(name, ' ' || chr(160))) AS pk,
           arg_min_null(plant_id, plant_id) AS site_id, arg_min_null(yard_id, plant_id) AS site_yard
    FROM catalog_plants GROUP BY ALL
),
rows AS (
    SELECT s.tenant, s.seq, s.fam, s.ck, trim(s.item_code, ' ' || chr(160)) AS item_code, 0 AS from_all,
           CASE WHEN st.use_yards AND s.fam = 1 AND n.site_yard IS NOT NULL THEN n.site_yard ELSE n.site_id END AS plant_id
    FROM selected s JOIN named_site n ON n.tenant = s.tenant AND n.pk = s.pk
    LEFT JOIN settings st ON st.tenant = s.tenant
    WHERE s.pk <> 'all'
    UNION ALL
    SELECT s.tenant, s.seq, s.fam, s.ck, trim(s.item_code, ' ' || chr(160)), 1,
           CASE WHEN st.use_yards AND s.fam = 1 AND p.yard_id IS NOT NULL THEN p.yard_id ELSE p.plant_id END
    FROM selected s JOIN catalog_plants p ON p.tenant = s.tenant AND p.kind = 'plant'
    LEFT JOIN settings st ON st.tenant = s.tenant
    WHERE s.pk = 'all'
),
best AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY tenant, plant_id, fam, ck ORDER BY from_all, seq) AS rn2 FROM rows r
    ) WHERE rn2 = 1
),
placed AS (
    SELECT b.tenant, b.plant_id, CAST(b.fam AS BIGINT) AS family_id, b.item_code, b.seq
    FROM best b
    WHERE NOT EXISTS (
        SELECT 1 FROM catalog_materials c
        WHERE c.tenant = b.tenant AND c.plant_id = b.plant_id AND c.family_id = b.fam
          AND lower(trim(c.item_code, ' ' || chr(160))) = b.ck)
),
prefixed AS (
    SELECT p.*, CASE family_id WHEN 1 THEN 'A' WHEN 2 THEN 'C' WHEN 3 THEN 'H' WHEN 4 THEN 'M' WHEN 5 THEN 'W' END || '261231' AS prefix
    FROM placed p
),
existing AS (
    SELECT tenant, substr(code, 1, 7) AS prefix, max(CAST(substr(code, 8) AS INTEGER)) AS top
    FROM catalog_materials WHERE regexp_matches(substr(code, 8), '^[0-9]{5}$')
    GROUP BY ALL
)
SELECT p.tenant, p.plant_id, p.family_id, p.item_code,
       p.prefix || lpad(CAST(coalesce(e.top + 1, 0) + row_number() OVER (PARTITION BY p.tenant, p.prefix ORDER BY p.plant_id, p.item_code) - 1 AS VARCHAR), 5, '0') AS code
FROM prefixed p LEFT JOIN existing e ON e.tenant = p.tenant AND e.prefix = p.prefix
