-- Per-hundredweight admixture doses in kilograms, from the mix's own converted cement and cementitious totals.
WITH units AS (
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
WHERE k.unit IN ('cw', 'oz/cwt cm', 'oz/cwt', 'oz/cwt c', 'ml/ckg', 'ml/ckg cm', 'ml/100kg', 'ml/100kg cm', 'ml/100kg c')
