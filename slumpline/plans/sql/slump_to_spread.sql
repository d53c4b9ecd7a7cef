-- Per mix, slump values of flowing mixes (any above 12 in or 304.8 mm) moved into spread columns.
WITH heads AS (
    SELECT * FROM (
        SELECT *, lower(trim(plant_code, ' ' || chr(160))) AS pk, lower(trim(mix_code, ' ' || chr(160))) AS mk,
               row_number() OVER (PARTITION BY tenant, lower(trim(plant_code, ' ' || chr(160))), lower(trim(mix_code, ' ' || chr(160))) ORDER BY seq) AS rn
        FROM mix_lines
    ) WHERE rn = 1
),
capped AS (
    SELECT h.*, CASE WHEN upper(t.unit_system) = 'US' THEN 12.0 ELSE 304.8 END AS cap
    FROM heads h LEFT JOIN tenant_settings t ON t.tenant = h.tenant
),
f AS (
    SELECT *, coalesce(slump > cap OR min_slump > cap OR max_slump > cap, false) AS flowing FROM capped
)
SELECT tenant, plant_code, mix_code,
       CASE WHEN flowing THEN NULL ELSE slump END AS slump,
       CASE WHEN flowing THEN NULL ELSE min_slump END AS min_slump,
       CASE WHEN flowing THEN NULL ELSE max_slump END AS max_slump,
       CASE WHEN flowing THEN slump END AS spread,
       CASE WHEN flowing THEN min_slump END AS min_spread,
       CASE WHEN flowing THEN max_slump END AS max_spread
FROM f
