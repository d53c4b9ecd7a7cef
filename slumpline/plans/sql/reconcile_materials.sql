-- Staged materials whose catalog row is missing or differs in type, gravity, cost, manufacturer or panel code.
WITH staged AS (
    SELECT * FROM (
        SELECT m.*, lower(trim(m.plant_name, ' ' || chr(160))) AS pk, lower(trim(m.item_code, ' ' || chr(160))) AS ck, lower(trim(m.cost_unit_name, ' ' || chr(160))) AS unit,
               row_number() OVER (PARTITION BY m.tenant, lower(trim(m.plant_name, ' ' || chr(160))), lower(trim(m.item_code, ' ' || chr(160))) ORDER BY m.seq) AS rn
        FROM staged_materials m
    ) WHERE rn = 1 AND pk IS DISTINCT FROM 'all'
),
site AS (
    SELECT tenant, lower(trim(name, ' ' || chr(160))) AS pk, min(plant_id) AS site_id, arg_min_null(yard_id, plant_id) AS yard_id FROM catalog_plants GROUP BY ALL
),
cat AS (
    SELECT s.seq, arg_min_null(struct_pack(material_id := c.material_id, tname := t.name, sg := c.sg, cost := c.cost,
                                          manufacturer := c.manufacturer, panel_code := c.panel_code), c.material_id) AS m
    FROM staged s JOIN site p ON p.tenant = s.tenant AND p.pk = s.pk
    JOIN catalog_materials c ON c.tenant = s.tenant AND lower(trim(c.item_code, ' ' || chr(160))) = s.ck
     AND (c.plant_id = p.site_id OR (c.family_id = 1 AND c.plant_id = p.yard_id))
    LEFT JOIN material_types t ON t.type_id = c.type_id
    GROUP BY s.seq
),
j AS (
    SELECT s.*, c.m, CASE
               WHEN s.cost IS NULL OR s.cost < 0 THEN NULL
               WHEN s.unit IN ('cy', '$/cy', '$//yd^3', '/y') THEN CASE WHEN s.specific_gravity > 0 THEN s.cost / 201.974026 * 264.17205 / s.specific_gravity END
               WHEN s.unit IN ('ga', 'gl', '$/gal', '$/gl', 'gallons') THEN CASE WHEN s.specific_gravity > 0 THEN s.cost * 264.17205 / s.specific_gravity END
               WHEN s.unit IN ('oz', '$/oz', 'fluid oz') THEN CASE WHEN s.specific_gravity > 0 THEN s.cost * 128 * 264.17205 / s.specific_gravity END
               WHEN s.unit IN ('lb', '$/lb', 'pounds') THEN s.cost * 2204.622719056
               WHEN s.unit IN ('dry oz', '$/dry oz') THEN s.cost * 16 * 2204.622719056
               WHEN s.unit IN ('tn', 'ton', 'tons', '$/ton', '$/tn') THEN s.cost * 1.102311359528
               WHEN s.unit IN ('l', 'lt', 'll', 'li', 'liter', 'liters', 'litres', '$/liter') THEN CASE WHEN s.specific_gravity > 0 THEN s.cost * 1000 / s.specific_gravity END
               WHEN s.unit IN ('ml', 'ml-liter') THEN CASE WHEN s.specific_gravity > 0 THEN s.cost * 1000000 / s.specific_gravity END
               WHEN s.unit IN ('/m', 'm3', '/m3', '$/m3') THEN CASE WHEN s.specific_gravity > 0 THEN s.cost / s.specific_gravity END
               WHEN s.unit IN ('kg', '$/kg') THEN s.cost * 1000
               WHEN s.unit IN ('mt', 'tm', 'to', '$/mton', '$/metric ton') THEN s.cost
           END AS new_cost FROM staged s LEFT JOIN cat c ON c.seq = s.seq
)
SELECT seq, 'missing' AS field, item_code AS staged_value, NULL::VARCHAR AS catalog_value FROM j WHERE m IS NULL
UNION ALL SELECT seq, 'type', material_type_name, m.tname FROM j
    WHERE m IS NOT NULL AND lower(trim(material_type_name, ' ' || chr(160))) IS DISTINCT FROM lower(trim(m.tname, ' ' || chr(160)))
UNION ALL SELECT seq, 'sg', CAST(specific_gravity AS VARCHAR), CAST(m.sg AS VARCHAR) FROM j
    WHERE m IS NOT NULL AND round(specific_gravity, 6) IS DISTINCT FROM round(m.sg, 6)
UNION ALL SELECT seq, 'cost', CAST(new_cost AS VARCHAR), CAST(m.cost AS VARCHAR) FROM j
    WHERE m IS NOT NULL AND cost IS NOT NULL AND round(new_cost, 6) IS DISTINCT FROM round(m.cost, 6)
UNION ALL SELECT seq, 'manufacturer', manufacturer_name, m.manufacturer FROM j
    WHERE m IS NOT NULL AND lower(trim(manufacturer_name, ' ' || chr(160))) IS DISTINCT FROM lower(trim(m.manufacturer, ' ' || chr(160)))
UNION ALL SELECT seq, 'panel_code', batch_panel_code, m.panel_code FROM j
    WHERE m IS NOT NULL AND coalesce(trim(batch_panel_code, ' ' || chr(160)), '') <> '' AND lower(trim(batch_panel_code, ' ' || chr(160))) IS DISTINCT FROM lower(trim(m.panel_code, ' ' || chr(160)))
