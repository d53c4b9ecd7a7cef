-- Cost of each staged material per metric ton, by its cost unit (null for unknown units, bad costs or missing gravity).
WITH u AS (
    SELECT seq, cost AS c, specific_gravity AS sg, lower(trim(cost_unit_name, ' ' || chr(160))) AS unit
    FROM staged_materials
)
SELECT seq,
       CASE
           WHEN c IS NULL OR c < 0 THEN NULL
           WHEN unit IN ('cy', '$/cy', '$//yd^3', '/y') THEN CASE WHEN sg > 0 THEN c / 201.974026 * 264.17205 / sg END
           WHEN unit IN ('ga', 'gl', '$/gal', '$/gl', 'gallons') THEN CASE WHEN sg > 0 THEN c * 264.17205 / sg END
           WHEN unit IN ('oz', '$/oz', 'fluid oz') THEN CASE WHEN sg > 0 THEN c * 128 * 264.17205 / sg END
           WHEN unit IN ('lb', '$/lb', 'pounds') THEN c * 2204.622719056
           WHEN unit IN ('dry oz', '$/dry oz') THEN c * 16 * 2204.622719056
           WHEN unit IN ('tn', 'ton', 'tons', '$/ton', '$/tn') THEN c * 1.102311359528
           WHEN unit IN ('l', 'lt', 'll', 'li', 'liter', 'liters', 'litres', '$/liter') THEN CASE WHEN sg > 0 THEN c * 1000 / sg END
           WHEN unit IN ('ml', 'ml-liter') THEN CASE WHEN sg > 0 THEN c * 1000000 / sg END
           WHEN unit IN ('/m', 'm3', '/m3', '$/m3') THEN CASE WHEN sg > 0 THEN c / sg END
           WHEN unit IN ('kg', '$/kg') THEN c * 1000
           WHEN unit IN ('mt', 'tm', 'to', '$/mton', '$/metric ton') THEN c
       END AS cost_per_ton
FROM u
