-- The recipes table after a load: each accepted mix the catalog already holds gets its staged lines in kilograms.
WITH accepted AS (
    SELECT DISTINCT tenant, lower(trim(plant_code, ' ' || chr(160))) AS pk, lower(trim(mix_code, ' ' || chr(160))) AS mk FROM (WITH plant_of AS (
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
) x JOIN mix_lines h ON h.seq = x.head) d WHERE accepted
),
cat AS (
    SELECT m.tenant, lower(trim(p.code, ' ' || chr(160))) AS pk, lower(trim(m.name, ' ' || chr(160))) AS mk, min(m.mix_id) AS mix_id
    FROM catalog_mixes m JOIN catalog_plants p ON p.plant_id = m.plant_id WHERE m.kind = 'mix' GROUP BY ALL
),
loaded AS (
    SELECT c.* FROM cat c JOIN accepted a ON a.tenant = c.tenant AND a.pk = c.pk AND a.mk = c.mk
),
plant_of AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS pk, min(plant_id) AS plant_id FROM catalog_plants WHERE kind = 'plant' GROUP BY ALL
),
resolved AS (
    SELECT tenant, plant_id, lower(item_code) AS ik, material_id FROM (WITH usable AS (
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
SELECT tenant, plant_id, code AS item_code, material_id, from_yard FROM ranked WHERE rn = 1) r
),
qty AS (SELECT * FROM (WITH units AS (
    SELECT l.*, lower(trim(l.quantity_unit_name, ' ' || chr(160))) AS unit,
           coalesce(upper(t.unit_system) = 'US', false) AS us
    FROM mix_lines l LEFT JOIN tenant_settings t ON t.tenant = l.tenant
),
plant_of AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS pk, min(plant_id) AS plant_id, arg_min_null(yard_id, plant_id) AS yard_id
    FROM catalog_plants WHERE kind = 'plant' GROUP BY ALL
),
usable AS (
    SELECT tenant, plant_id, material_id, sg, moisture, lower(trim(item_code, ' ' || chr(160))) AS k
    FROM catalog_materials WHERE NOT inactive AND allowed_in_recipes AND trim(item_code, ' ' || chr(160)) <> ''
),
resolved AS (
    SELECT * FROM (
        SELECT p.tenant, p.pk, u.k, u.sg, u.moisture,
               row_number() OVER (PARTITION BY p.tenant, p.pk, u.k ORDER BY (u.plant_id = p.yard_id AND u.plant_id <> p.plant_id), u.material_id DESC) AS rn
        FROM plant_of p JOIN usable u ON u.tenant = p.tenant AND (u.plant_id = p.plant_id OR u.plant_id = p.yard_id)
    ) WHERE rn = 1
),
lined AS (
    SELECT x.*, r.sg, coalesce(r.moisture > 0, false) AS liquid
    FROM units x LEFT JOIN resolved r
      ON r.tenant = x.tenant AND r.pk = lower(trim(x.plant_code, ' ' || chr(160))) AND r.k = lower(trim(x.material_item_code, ' ' || chr(160)))
),
kg AS (
    SELECT *, CASE
        WHEN unit IN ('lb', 'pounds') THEN quantity * 0.45359240000781
        WHEN unit IN ('kg', 'kilograms', 'kg/m^3') THEN quantity
        WHEN unit IN ('gr') THEN quantity / 1000
        WHEN unit IN ('oz', 'lq oz', 'ounces', 'fluid oz', 'fl oz', 'fo') THEN quantity * sg * 0.0651984837440621 * 0.45359240000781
        WHEN unit IN ('gl', 'ga', 'gal', 'gallons') THEN quantity * sg / 0.26417205
        WHEN unit IN ('cy', 'cyd', 'cubic yards') THEN quantity * 201.974026 * sg / 0.26417205
        WHEN unit IN ('l', 'lt', 'li', 'liters', 'litre') THEN quantity * sg
        WHEN unit IN ('ml', 'ml-liter', 'milliliters', 'ml/m3', 'ml/m^3', 'cc') THEN quantity * sg / 1000
        WHEN unit = 'per cubic yard' AND us THEN CASE WHEN liquid THEN quantity * sg * 0.0651984837440621 * 0.45359240000781 ELSE quantity * 0.45359240000781 END
        WHEN unit IN ('ds', 'bg', 'bag', 'bags') THEN CASE WHEN us THEN quantity * sg * 0.0651984837440621 * 0.45359240000781 ELSE quantity * sg / 1000 END
        WHEN unit IN ('ea', 'each') THEN CASE WHEN us THEN quantity * 0.45359240000781 ELSE quantity END
    END AS quantity_kg
    FROM lined
)
SELECT seq, quantity_kg FROM kg) q),
dose AS (SELECT * FROM (WITH units AS (
    SELECT l.*, lower(trim(l.quantity_unit_name, ' ' || chr(160))) AS unit,
           coalesce(upper(t.unit_system) = 'US', false) AS us
    FROM mix_lines l LEFT JOIN tenant_settings t ON t.tenant = l.tenant
),
plant_of AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS pk, min(plant_id) AS plant_id, arg_min_null(yard_id, plant_id) AS yard_id
    FROM catalog_plants WHERE kind = 'plant' GROUP BY ALL
),
usable AS (
    SELECT tenant, plant_id, material_id, sg, moisture, family_id, lower(trim(item_code, ' ' || chr(160))) AS k
    FROM catalog_materials WHERE NOT inactive AND allowed_in_recipes AND trim(item_code, ' ' || chr(160)) <> ''
),
resolved AS (
    SELECT * FROM (
        SELECT p.tenant, p.pk, u.k, u.sg, u.moisture, u.family_id,
               row_number() OVER (PARTITION BY p.tenant, p.pk, u.k ORDER BY (u.plant_id = p.yard_id AND u.plant_id <> p.plant_id), u.material_id DESC) AS rn
        FROM plant_of p JOIN usable u ON u.tenant = p.tenant AND (u.plant_id = p.plant_id OR u.plant_id = p.yard_id)
    ) WHERE rn = 1
),
lined AS (
    SELECT x.*, r.sg, r.family_id, coalesce(r.moisture > 0, false) AS liquid
    FROM units x LEFT JOIN resolved r
      ON r.tenant = x.tenant AND r.pk = lower(trim(x.plant_code, ' ' || chr(160))) AND r.k = lower(trim(x.material_item_code, ' ' || chr(160)))
),
kg AS (
    SELECT *, CASE
        WHEN unit IN ('lb', 'pounds') THEN quantity * 0.45359240000781
        WHEN unit IN ('kg', 'kilograms', 'kg/m^3') THEN quantity
        WHEN unit IN ('gr') THEN quantity / 1000
        WHEN unit IN ('oz', 'lq oz', 'ounces', 'fluid oz', 'fl oz', 'fo') THEN quantity * sg * 0.0651984837440621 * 0.45359240000781
        WHEN unit IN ('gl', 'ga', 'gal', 'gallons') THEN quantity * sg / 0.26417205
        WHEN unit IN ('cy', 'cyd', 'cubic yards') THEN quantity * 201.974026 * sg / 0.26417205
        WHEN unit IN ('l', 'lt', 'li', 'liters', 'litre') THEN quantity * sg
        WHEN unit IN ('ml', 'ml-liter', 'milliliters', 'ml/m3', 'ml/m^3', 'cc') THEN quantity * sg / 1000
        WHEN unit = 'per cubic yard' AND us THEN CASE WHEN liquid THEN quantity * sg * 0.0651984837440621 * 0.45359240000781 ELSE quantity * 0.45359240000781 END
        WHEN unit IN ('ds', 'bg', 'bag', 'bags') THEN CASE WHEN us THEN quantity * sg * 0.0651984837440621 * 0.45359240000781 ELSE quantity * sg / 1000 END
        WHEN unit IN ('ea', 'each') THEN CASE WHEN us THEN quantity * 0.45359240000781 ELSE quantity END
    END AS quantity_kg
    FROM lined
),
keyed AS (
    SELECT *, lower(trim(plant_code, ' ' || chr(160))) AS pk2, lower(trim(mix_code, ' ' || chr(160))) AS mk FROM kg
),
totals AS (
    SELECT tenant, pk2, mk,
           coalesce(sum(CASE WHEN family_id IN (2, 4) THEN quantity_kg END), 0.0) AS cm,
           coalesce(sum(CASE WHEN family_id = 2 THEN quantity_kg END), 0.0) AS c
    FROM keyed GROUP BY tenant, pk2, mk
)
SELECT k.seq,
       CASE
           WHEN k.unit IN ('cw', 'oz/cwt cm', 'oz/cwt') THEN CASE WHEN round(t.cm, 2) > 0 THEN k.quantity * k.sg * 0.0651984837440621 * t.cm / 100 END
           WHEN k.unit = 'oz/cwt c' THEN CASE WHEN round(t.c, 2) > 0 THEN k.quantity * k.sg * 0.0651984837440621 * t.c / 100 END
           WHEN k.unit IN ('ml/ckg', 'ml/ckg cm', 'ml/100kg', 'ml/100kg cm') THEN CASE WHEN round(t.cm, 2) > 0 THEN k.quantity * k.sg * t.cm / 100000 END
           WHEN k.unit = 'ml/100kg c' THEN CASE WHEN round(t.c, 2) > 0 THEN k.quantity * k.sg * 0.00001 * t.c END
       END AS quantity_kg
FROM keyed k
JOIN totals t ON t.tenant = k.tenant AND t.pk2 IS NOT DISTINCT FROM k.pk2 AND t.mk IS NOT DISTINCT FROM k.mk
WHERE k.unit IN ('cw', 'oz/cwt cm', 'oz/cwt', 'oz/cwt c', 'ml/ckg', 'ml/ckg cm', 'ml/100kg', 'ml/100kg cm', 'ml/100kg c')) d),
new_rows AS (
    SELECT o.mix_id AS entity_id, 'mix' AS entity_type, r.material_id, coalesce(q.quantity_kg, d.quantity_kg) AS quantity_kg
    FROM mix_lines l
    JOIN loaded o ON o.tenant = l.tenant AND o.pk = lower(trim(l.plant_code, ' ' || chr(160))) AND o.mk = lower(trim(l.mix_code, ' ' || chr(160)))
    JOIN plant_of p ON p.tenant = l.tenant AND p.pk = lower(trim(l.plant_code, ' ' || chr(160)))
    JOIN resolved r ON r.tenant = l.tenant AND r.plant_id = p.plant_id AND r.ik = lower(trim(l.material_item_code, ' ' || chr(160)))
    LEFT JOIN qty q ON q.seq = l.seq
    LEFT JOIN dose d ON d.seq = l.seq
    WHERE coalesce(q.quantity_kg, d.quantity_kg) IS NOT NULL
)
SELECT entity_id, entity_type, material_id, quantity_kg FROM catalog_recipes r
WHERE NOT (r.entity_type = 'mix' AND r.entity_id IN (SELECT mix_id FROM loaded))
UNION ALL
SELECT entity_id, entity_type, material_id, quantity_kg FROM new_rows
