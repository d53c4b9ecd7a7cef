-- Each tenant's plant codes from its mix lines and XML locations, with the catalog plant's batch size.
WITH codes AS (
    SELECT tenant, trim(plant_code, ' ' || chr(160)) AS c, 0 AS src, seq AS ord FROM mix_lines
    UNION ALL
    SELECT tenant, trim(l.location_code, ' ' || chr(160)), 1, record_id FROM (SELECT tenant, record_id, unnest(locations) AS l FROM xml_items)
),
d AS (
    SELECT tenant, lower(c) AS k, arg_min_null(c, (src, ord)) AS plant_code FROM codes WHERE c <> '' GROUP BY ALL
),
cat AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS k, arg_min_null(max_batch_size, plant_id) AS max_batch_size
    FROM catalog_plants WHERE kind = 'plant' GROUP BY ALL
)
SELECT d.tenant, d.plant_code, c.k IS NOT NULL AS in_catalog, c.max_batch_size
FROM d LEFT JOIN cat c ON c.tenant = d.tenant AND c.k = d.k
