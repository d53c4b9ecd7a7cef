-- Mixes that dose an admixture but have no positive cement-plus-mineral quantity.
WITH lines AS (
    SELECT l.*, lower(trim(l.plant_code, ' ' || chr(160))) AS pk, lower(trim(l.mix_code, ' ' || chr(160))) AS mk,
           lower(trim(l.material_item_code, ' ' || chr(160))) AS ik
    FROM mix_lines l
),
plant_of AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS pk, min(plant_id) AS plant_id, arg_min_null(yard_id, plant_id) AS yard_id
    FROM catalog_plants WHERE kind = 'plant' GROUP BY ALL
),
cat AS (
    SELECT l.seq, arg_min_null(c.family_id, c.material_id) AS fam
    FROM lines l JOIN plant_of p ON p.tenant = l.tenant AND p.pk = l.pk
    JOIN catalog_materials c ON c.tenant = l.tenant AND lower(trim(c.item_code, ' ' || chr(160))) = l.ik
     AND (c.plant_id = p.plant_id OR c.plant_id = p.yard_id)
    GROUP BY l.seq
),
staged AS (
    SELECT tenant, lower(trim(item_code, ' ' || chr(160))) AS ik, first(family_material_type_name ORDER BY seq) AS fname
    FROM staged_materials WHERE trim(item_code, ' ' || chr(160)) <> '' GROUP BY ALL
),
fam AS (
    SELECT l.*, coalesce(c.fam,
        CASE lower(trim(s.fname, ' ' || chr(160))) WHEN 'aggregate' THEN 1 WHEN 'cement' THEN 2 WHEN 'admixture & fiber' THEN 3 WHEN 'mineral' THEN 4 WHEN 'water' THEN 5 END,
        CASE lower(trim(l.family_material_type_name, ' ' || chr(160))) WHEN 'aggregate' THEN 1 WHEN 'cement' THEN 2 WHEN 'admixture & fiber' THEN 3 WHEN 'mineral' THEN 4 WHEN 'water' THEN 5 END) AS family
    FROM lines l LEFT JOIN cat c ON c.seq = l.seq LEFT JOIN staged s ON s.tenant = l.tenant AND s.ik = l.ik
),
per_mix AS (
    SELECT tenant, pk, mk, min(seq) AS head, bool_or(family = 3) AS has_admix,
           coalesce(sum(CASE WHEN family IN (2, 4) THEN quantity END), 0.0) AS cm
    FROM fam GROUP BY tenant, pk, mk
)
SELECT h.tenant, h.plant_code, h.mix_code, m.cm AS cementitious_total
FROM per_mix m JOIN mix_lines h ON h.seq = m.head
WHERE m.has_admix AND NOT (m.cm > 0)
