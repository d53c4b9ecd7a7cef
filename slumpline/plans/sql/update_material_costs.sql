-- Catalog materials whose cost the load replaces with the first staged per-ton cost of their plant (or yard for aggregates).
WITH staged AS (
    SELECT *, lower(trim(plant_name, ' ' || chr(160))) AS pk, lower(trim(item_code, ' ' || chr(160))) AS ck,
           lower(trim(cost_unit_name, ' ' || chr(160))) AS unit
    FROM staged_materials
),
firsts AS (
    SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY tenant, pk, ck ORDER BY seq) AS rn FROM staged s WHERE coalesce(ck, '') <> '')
    WHERE rn = 1
),
costed AS (
    SELECT *,
       CASE
           WHEN cost IS NULL OR cost < 0 THEN NULL
           WHEN unit IN ('cy', '$/cy', '$//yd^3', '/y') THEN CASE WHEN specific_gravity > 0 THEN cost / 201.974026 * 264.17205 / specific_gravity END
           WHEN unit IN ('ga', 'gl', '$/gal', '$/gl', 'gallons') THEN CASE WHEN specific_gravity > 0 THEN cost * 264.17205 / specific_gravity END
           WHEN unit IN ('oz', '$/oz', 'fluid oz') THEN CASE WHEN specific_gravity > 0 THEN cost * 128 * 264.17205 / specific_gravity END
           WHEN unit IN ('lb', '$/lb', 'pounds') THEN cost * 2204.622719056
           WHEN unit IN ('dry oz', '$/dry oz') THEN cost * 16 * 2204.622719056
           WHEN unit IN ('tn', 'ton', 'tons', '$/ton', '$/tn') THEN cost * 1.102311359528
           WHEN unit IN ('l', 'lt', 'll', 'li', 'liter', 'liters', 'litres', '$/liter') THEN CASE WHEN specific_gravity > 0 THEN cost * 1000 / specific_gravity END
           WHEN unit IN ('ml', 'ml-liter') THEN CASE WHEN specific_gravity > 0 THEN cost * 1000000 / specific_gravity END
           WHEN unit IN ('/m', 'm3', '/m3', '$/m3') THEN CASE WHEN specific_gravity > 0 THEN cost / specific_gravity END
           WHEN unit IN ('kg', '$/kg') THEN cost * 1000
           WHEN unit IN ('mt', 'tm', 'to', '$/mton', '$/metric ton') THEN cost
       END AS new_cost
    FROM firsts
),
site AS (
    SELECT tenant, lower(trim(name, ' ' || chr(160))) AS pk, arg_min_null(plant_id, plant_id) AS site_id, arg_min_null(yard_id, plant_id) AS yard_id
    FROM catalog_plants GROUP BY ALL
),
matches AS (
    SELECT c.material_id, c.cost AS old_cost, s.new_cost, s.seq
    FROM costed s JOIN site p ON p.tenant = s.tenant AND p.pk = s.pk
    JOIN catalog_materials c ON c.tenant = s.tenant AND lower(trim(c.item_code, ' ' || chr(160))) = s.ck
     AND (c.plant_id = p.site_id OR (c.family_id = 1 AND c.plant_id = p.yard_id))
),
changes AS (
    SELECT * FROM matches
    WHERE new_cost IS NOT NULL AND new_cost >= 0
      AND NOT (new_cost <= 0.0001 AND coalesce(old_cost > 0.0001, false))
      AND round(new_cost, 6) IS DISTINCT FROM round(old_cost, 6)
)
SELECT material_id, arg_min_null(old_cost, seq) AS old_cost, arg_min_null(new_cost, seq) AS new_cost
FROM changes GROUP BY material_id
