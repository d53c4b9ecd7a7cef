-- Broken rules per staged material row: plant, family, type, name, date, gravity, cost, cost unit and batching order.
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
SELECT seq, rule FROM rules
