-- Per tenant with staged rows: row counts, rule findings, missing materials, and accepted mixes.
WITH tenants AS (
    SELECT tenant FROM staged_materials UNION SELECT tenant FROM mix_lines
),
mat_findings AS (
    SELECT s.tenant, count(*) AS n FROM (WITH RECURSIVE type_walk(start_id, cur, depth, seen) AS (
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
s AS (
    SELECT m.*, t.date_format,
           nullif(lower(trim(m.plant_name, ' ' || chr(160))), '') AS pk,
           nullif(lower(trim(m.family_material_type_name, ' ' || chr(160))), '') AS fk,
           nullif(lower(trim(m.material_type_name, ' ' || chr(160))), '') AS tk,
           CASE lower(trim(m.family_material_type_name, ' ' || chr(160)))
               WHEN 'aggregate' THEN 1 WHEN 'cement' THEN 2 WHEN 'admixture & fiber' THEN 3 WHEN 'mineral' THEN 4 WHEN 'water' THEN 5 END AS fam,
           nullif(trim(m.material_date, ' ' || chr(160)), '') AS d,
           nullif(lower(trim(m.cost_unit_name, ' ' || chr(160))), '') AS cu,
           nullif(trim(m.batching_order_number, ' ' || chr(160)), '') AS bo
    FROM staged_materials m LEFT JOIN tenant_settings t ON t.tenant = m.tenant
),
rules AS (
    SELECT seq, 'plant_blank' AS rule FROM s WHERE pk IS NULL
    UNION ALL SELECT seq, 'plant_unknown' FROM s WHERE pk IS NOT NULL AND pk <> 'all'
        AND NOT EXISTS (SELECT 1 FROM catalog_plants p WHERE p.tenant = s.tenant AND lower(trim(p.name, ' ' || chr(160))) = s.pk)
    UNION ALL SELECT seq, 'family_blank' FROM s WHERE fk IS NULL
    UNION ALL SELECT seq, 'family_invalid' FROM s WHERE fk IS NOT NULL AND fam IS NULL
    UNION ALL SELECT seq, 'type_blank' FROM s WHERE tk IS NULL
    UNION ALL SELECT seq, 'type_unknown' FROM s WHERE tk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM type_family f WHERE f.type_key = s.tk)
    UNION ALL SELECT seq, 'type_wrong_family' FROM s WHERE fam IS NOT NULL AND tk IS NOT NULL
        AND EXISTS (SELECT 1 FROM type_family f WHERE f.type_key = s.tk)
        AND NOT EXISTS (SELECT 1 FROM type_family f WHERE f.type_key = s.tk AND f.family_id = s.fam)
    UNION ALL SELECT seq, 'trade_name_blank' FROM s WHERE coalesce(trim(trade_name, ' ' || chr(160)), '') = ''
    UNION ALL SELECT seq, 'bad_date' FROM s WHERE d IS NOT NULL
        AND CASE WHEN date_format = 'dd/MM/yyyy' THEN try_strptime(d, '%d/%m/%Y') ELSE try_strptime(d, '%m/%d/%Y') END IS NULL
    UNION ALL SELECT seq, 'sg_range' FROM s WHERE specific_gravity IS NULL OR specific_gravity < 0.4 OR specific_gravity >= 10
    UNION ALL SELECT seq, 'cost_negative' FROM s WHERE cost < 0
    UNION ALL SELECT seq, 'cost_unit_unknown' FROM s WHERE cu IS NOT NULL AND cu NOT IN (
        'cy', '$/cy', '$//yd^3', '/y', 'ga', 'gl', '$/gal', '$/gl', 'gallons', 'oz', '$/oz', 'fluid oz', 'lb', '$/lb', 'pounds',
        'dry oz', '$/dry oz', 'tn', 'ton', 'tons', '$/ton', '$/tn', 'l', 'lt', 'll', 'li', 'liter', 'liters', 'litres', '$/liter',
        'ml', 'ml-liter', '/m', 'm3', '/m3', '$/m3', 'kg', '$/kg', 'mt', 'tm', 'to', '$/mton', '$/metric ton')
    UNION ALL SELECT seq, 'order_not_numeric' FROM s WHERE bo IS NOT NULL AND NOT regexp_matches(bo, '^[+-]?[0-9]+$')
)
SELECT seq, rule FROM rules) f JOIN staged_materials s ON s.seq = f.seq GROUP BY s.tenant
),
line_findings AS (
    SELECT l.tenant, count(*) AS n FROM (WITH k AS (
    SELECT *,
           lower(trim(plant_code, ' ' || chr(160))) AS pk, lower(trim(mix_code, ' ' || chr(160))) AS mk,
           lower(trim(material_item_code, ' ' || chr(160))) AS ik,
           lower(trim(quantity_unit_name, ' ' || chr(160))) AS unit
    FROM mix_lines
),
c AS (
    SELECT *, count(*) OVER (PARTITION BY tenant, pk, mk, ik) AS n FROM k
),
rules AS (
    SELECT seq, 'item_blank' AS rule FROM c WHERE coalesce(ik, '') = ''
    UNION ALL SELECT seq, 'quantity_null' FROM c WHERE quantity IS NULL
    UNION ALL SELECT seq, 'quantity_negative' FROM c WHERE quantity < 0
    UNION ALL SELECT seq, 'unit_unknown' FROM c WHERE coalesce(unit, '') NOT IN (
        'lb', 'pounds', 'kg', 'kilograms', 'kg/m^3', 'gr', 'oz', 'lq oz', 'ounces', 'fluid oz', 'fl oz', 'fo',
        'gl', 'ga', 'gal', 'gallons', 'cy', 'cyd', 'cubic yards', 'l', 'lt', 'li', 'liters', 'litre',
        'ml', 'ml-liter', 'milliliters', 'ml/m3', 'ml/m^3', 'cc', 'per cubic yard', 'ds', 'bg', 'bag', 'bags', 'ea', 'each')
    UNION ALL SELECT seq, 'item_repeated' FROM c WHERE coalesce(ik, '') <> '' AND n > 1
)
SELECT seq, rule FROM rules) f JOIN mix_lines l ON l.seq = f.seq GROUP BY l.tenant
),
missing AS (
    SELECT tenant, count(*) AS n FROM (WITH pairs AS (
    SELECT tenant, lower(trim(plant_code, ' ' || chr(160))) AS pk, lower(trim(material_item_code, ' ' || chr(160))) AS ik,
           arg_min_null(plant_code, seq) AS plant_code, arg_min_null(trim(material_item_code, ' ' || chr(160)), seq) AS item_code, count(*) AS lines
    FROM mix_lines
    WHERE trim(material_item_code, ' ' || chr(160)) <> ''
    GROUP BY ALL
),
plant_of AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS pk, arg_min_null(plant_id, plant_id) AS plant_id,
           arg_min_null(yard_id, plant_id) AS yard_id, arg_min_null(lower(trim(name, ' ' || chr(160))), plant_id) AS name_key
    FROM catalog_plants WHERE kind = 'plant' GROUP BY ALL
),
staged AS (
    SELECT DISTINCT tenant, lower(trim(plant_name, ' ' || chr(160))) AS nk, lower(trim(item_code, ' ' || chr(160))) AS ik
    FROM staged_materials
),
usable AS (
    SELECT DISTINCT tenant, plant_id, lower(trim(item_code, ' ' || chr(160))) AS ik
    FROM catalog_materials WHERE NOT inactive AND allowed_in_recipes
)
SELECT p.tenant, p.plant_code, p.item_code,
       EXISTS (SELECT 1 FROM staged s WHERE s.tenant = p.tenant AND s.ik = p.ik AND (s.nk = 'all' OR s.nk = pl.name_key)) AS in_staging,
       p.lines
FROM pairs p LEFT JOIN plant_of pl ON pl.tenant = p.tenant AND pl.pk = p.pk
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.tenant = p.tenant AND u.ik = p.ik AND (u.plant_id = pl.plant_id OR u.plant_id = pl.yard_id))) m WHERE NOT in_staging GROUP BY tenant
),
decisions AS (
    SELECT tenant, count(*) AS n, count(*) FILTER (WHERE accepted) AS ok FROM (WITH plant_of AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS pk, min(plant_id) AS plant_id, arg_min_null(yard_id, plant_id) AS yard_id
    FROM catalog_plants WHERE kind = 'plant' GROUP BY ALL
),
usable AS (
    SELECT tenant, plant_id, material_id, family_id, lower(trim(item_code, ' ' || chr(160))) AS ik
    FROM catalog_materials WHERE NOT inactive AND allowed_in_recipes AND trim(item_code, ' ' || chr(160)) <> ''
),
resolved AS (
    SELECT * FROM (
        SELECT p.tenant, p.pk, u.ik, u.family_id,
               row_number() OVER (PARTITION BY p.tenant, p.pk, u.ik ORDER BY (u.plant_id <> p.plant_id), u.material_id DESC) AS rn
        FROM plant_of p JOIN usable u ON u.tenant = p.tenant AND (u.plant_id = p.plant_id OR u.plant_id = p.yard_id)
    ) WHERE rn = 1
),
lines AS (
    SELECT l.*, lower(trim(l.plant_code, ' ' || chr(160))) AS pk, lower(trim(l.mix_code, ' ' || chr(160))) AS mk, lower(trim(l.material_item_code, ' ' || chr(160))) AS ik,
           lower(trim(l.quantity_unit_name, ' ' || chr(160))) AS unit
    FROM mix_lines l
),
fam AS (
    SELECT l.*, r.family_id, r.ik IS NOT NULL AS resolved FROM lines l
    LEFT JOIN resolved r ON r.tenant = l.tenant AND r.pk = l.pk AND r.ik = l.ik
),
rep AS (
    SELECT tenant, pk, mk, max(n) > 1 AS repeated FROM (
        SELECT tenant, pk, mk, ik, count(*) AS n FROM lines WHERE coalesce(ik, '') <> '' GROUP BY ALL
    ) GROUP BY ALL
),
per_mix AS (
    SELECT tenant, pk, mk, min(seq) AS head,
           bool_and(resolved) AS all_resolved,
           bool_or(family_id = 3) AS has_admix,
           coalesce(sum(CASE WHEN family_id IN (2, 4) THEN quantity END), 0) AS cm,
           coalesce(sum(CASE WHEN family_id = 2 THEN quantity END), 0) AS c,
           bool_or(family_id = 3 AND unit = 'oz/cwt c') AS oz_c
    FROM fam GROUP BY tenant, pk, mk
)
SELECT h.tenant, h.plant_code, h.mix_code,
       reason IS NULL AS accepted, reason
FROM (
    SELECT m.*,
           CASE
               WHEN NOT EXISTS (SELECT 1 FROM plant_of p WHERE p.tenant = m.tenant AND p.pk = m.pk) THEN 'plant_unknown'
               WHEN coalesce(m.mk, '') = '' THEN 'code_blank'
               WHEN coalesce(r.repeated, false) THEN 'item_repeated'
               WHEN NOT m.all_resolved THEN 'item_unresolved'
               WHEN m.has_admix AND NOT (m.cm > 0) THEN 'no_binder'
               WHEN m.oz_c AND NOT (m.c > 0) THEN 'no_cement'
           END AS reason
    FROM per_mix m LEFT JOIN rep r ON r.tenant = m.tenant AND r.pk IS NOT DISTINCT FROM m.pk AND r.mk IS NOT DISTINCT FROM m.mk
) x JOIN mix_lines h ON h.seq = x.head) d GROUP BY tenant
)
SELECT t.tenant,
       (SELECT count(*) FROM staged_materials s WHERE s.tenant = t.tenant) AS staged_materials,
       (SELECT count(*) FROM mix_lines l WHERE l.tenant = t.tenant) AS mix_lines,
       coalesce(mf.n, 0) AS material_findings, coalesce(lf.n, 0) AS line_findings, coalesce(mi.n, 0) AS missing_pairs,
       coalesce(d.n, 0) AS mixes, coalesce(d.ok, 0) AS accepted_mixes
FROM tenants t
LEFT JOIN mat_findings mf ON mf.tenant = t.tenant
LEFT JOIN line_findings lf ON lf.tenant = t.tenant
LEFT JOIN missing mi ON mi.tenant = t.tenant
LEFT JOIN decisions d ON d.tenant = t.tenant
