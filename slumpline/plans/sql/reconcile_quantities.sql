-- Staged recipe quantities per mix and material against the loaded catalog recipe, converted back to the entered unit.
WITH plant_of AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS pk, min(plant_id) AS plant_id, arg_min_null(yard_id, plant_id) AS yard_id
    FROM catalog_plants WHERE kind = 'plant' GROUP BY ALL
),
usable AS (
    SELECT tenant, plant_id, material_id, lower(trim(item_code, ' ' || chr(160))) AS ik
    FROM catalog_materials WHERE NOT inactive AND allowed_in_recipes AND trim(item_code, ' ' || chr(160)) <> ''
),
resolved AS (
    SELECT * FROM (
        SELECT p.tenant, p.pk, u.ik, u.material_id,
               row_number() OVER (PARTITION BY p.tenant, p.pk, u.ik ORDER BY (u.plant_id <> p.plant_id), u.material_id DESC) AS rn
        FROM plant_of p JOIN usable u ON u.tenant = p.tenant AND (u.plant_id = p.plant_id OR u.plant_id = p.yard_id)
    ) WHERE rn = 1
),
lines AS (
    SELECT l.seq, l.tenant, l.plant_code, l.mix_code, l.quantity, lower(trim(l.plant_code, ' ' || chr(160))) AS pk, lower(trim(l.mix_code, ' ' || chr(160))) AS mk,
           lower(trim(l.quantity_unit_name, ' ' || chr(160))) AS unit, coalesce(upper(t.unit_system) = 'US', true) AS us,
           r.material_id, c.sg, c.family_id, coalesce(c.moisture > 0, false) AS liquid
    FROM mix_lines l
    LEFT JOIN tenant_settings t ON t.tenant = l.tenant
    LEFT JOIN resolved r ON r.tenant = l.tenant AND r.pk = lower(trim(l.plant_code, ' ' || chr(160))) AND r.ik = lower(trim(l.material_item_code, ' ' || chr(160)))
    LEFT JOIN catalog_materials c ON c.material_id = r.material_id
),
kgs AS (SELECT *, CASE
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
    END AS kg, CASE
        WHEN unit IN ('lb', 'pounds') THEN 1.0 * 0.45359240000781
        WHEN unit IN ('kg', 'kilograms', 'kg/m^3') THEN 1.0
        WHEN unit IN ('gr') THEN 1.0 / 1000
        WHEN unit IN ('oz', 'lq oz', 'ounces', 'fluid oz', 'fl oz', 'fo') THEN 1.0 * sg * 0.0651984837440621 * 0.45359240000781
        WHEN unit IN ('gl', 'ga', 'gal', 'gallons') THEN 1.0 * sg / 0.26417205
        WHEN unit IN ('cy', 'cyd', 'cubic yards') THEN 1.0 * 201.974026 * sg / 0.26417205
        WHEN unit IN ('l', 'lt', 'li', 'liters', 'litre') THEN 1.0 * sg
        WHEN unit IN ('ml', 'ml-liter', 'milliliters', 'ml/m3', 'ml/m^3', 'cc') THEN 1.0 * sg / 1000
        WHEN unit = 'per cubic yard' AND us THEN CASE WHEN liquid THEN 1.0 * sg * 0.0651984837440621 * 0.45359240000781 ELSE 1.0 * 0.45359240000781 END
        WHEN unit IN ('ds', 'bg', 'bag', 'bags') THEN CASE WHEN us THEN 1.0 * sg * 0.0651984837440621 * 0.45359240000781 ELSE 1.0 * sg / 1000 END
        WHEN unit IN ('ea', 'each') THEN CASE WHEN us THEN 1.0 * 0.45359240000781 ELSE 1.0 END
    END AS kg_factor FROM lines),
totals AS (
    SELECT tenant, pk, mk, sum(CASE WHEN family_id IN (2, 4) THEN kg END) AS cm, sum(CASE WHEN family_id = 2 THEN kg END) AS c
    FROM kgs GROUP BY tenant, pk, mk
),
line_factors AS (
    SELECT k.*, coalesce(k.kg_factor,
        CASE
            WHEN k.unit IN ('cw', 'oz/cwt cm', 'oz/cwt') THEN CASE WHEN round(coalesce(t.cm, 0), 2) > 0 THEN k.sg * 0.0651984837440621 * coalesce(t.cm, 0) / 100 END
            WHEN k.unit = 'oz/cwt c' THEN CASE WHEN round(coalesce(t.c, 0), 2) > 0 THEN k.sg * 0.0651984837440621 * coalesce(t.c, 0) / 100 END
            WHEN k.unit IN ('ml/ckg', 'ml/ckg cm', 'ml/100kg', 'ml/100kg cm') THEN CASE WHEN round(coalesce(t.cm, 0), 2) > 0 THEN k.sg * coalesce(t.cm, 0) / 100000 END
            WHEN k.unit = 'ml/100kg c' THEN CASE WHEN round(coalesce(t.c, 0), 2) > 0 THEN k.sg * 0.00001 * coalesce(t.c, 0) END
        END) AS factor
    FROM kgs k LEFT JOIN totals t ON t.tenant = k.tenant AND t.pk IS NOT DISTINCT FROM k.pk AND t.mk IS NOT DISTINCT FROM k.mk
    WHERE k.material_id IS NOT NULL
),
factored AS (
    SELECT tenant, pk, mk, material_id, sum(quantity) AS staged_quantity, min(seq) AS first_seq, arg_min(factor, seq) AS factor
    FROM line_factors WHERE factor IS NOT NULL AND factor <> 0 GROUP BY tenant, pk, mk, material_id
),
cat_mix AS (
    SELECT m.tenant, lower(trim(p.code, ' ' || chr(160))) AS pk, lower(trim(m.name, ' ' || chr(160))) AS mk, min(m.mix_id) AS mix_id
    FROM catalog_mixes m JOIN catalog_plants p ON p.plant_id = m.plant_id WHERE m.kind = 'mix' GROUP BY ALL
),
rec AS (
    SELECT entity_id AS mix_id, material_id, sum(quantity_kg) AS cat_kg FROM catalog_recipes WHERE entity_type = 'mix' GROUP BY ALL
),
out AS (
    SELECT f.*, m.mix_id, r.cat_kg, r.cat_kg / f.factor AS catalog_quantity,
           CASE WHEN m.mix_id IS NULL THEN 'missing_mix' WHEN r.cat_kg IS NULL THEN 'missing_line'
                WHEN round(f.staged_quantity, 6) <> round(r.cat_kg / f.factor, 6) THEN 'mismatch' ELSE 'match' END AS status
    FROM factored f
    LEFT JOIN cat_mix m ON m.tenant = f.tenant AND m.pk = f.pk AND m.mk = f.mk
    LEFT JOIN rec r ON r.mix_id = m.mix_id AND r.material_id = f.material_id
    WHERE f.factor IS NOT NULL AND f.factor <> 0
)
SELECT o.tenant, h.plant_code, h.mix_code, o.material_id, o.status, o.staged_quantity, o.catalog_quantity
FROM out o JOIN mix_lines h ON h.seq = o.first_seq
WHERE o.status <> 'match'
