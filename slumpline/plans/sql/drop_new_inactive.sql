-- Inactive staged mixes the catalog does not hold yet, which a load skips.
WITH heads AS (
    SELECT * FROM (
        SELECT *, lower(trim(plant_code, ' ' || chr(160))) AS pk, lower(trim(mix_code, ' ' || chr(160))) AS mk,
               row_number() OVER (PARTITION BY tenant, lower(trim(plant_code, ' ' || chr(160))), lower(trim(mix_code, ' ' || chr(160))) ORDER BY seq) AS rn
        FROM mix_lines
    ) WHERE rn = 1
),
cat AS (
    SELECT DISTINCT m.tenant, lower(trim(p.code, ' ' || chr(160))) AS pk, lower(trim(m.name, ' ' || chr(160))) AS mk
    FROM catalog_mixes m JOIN catalog_plants p ON p.plant_id = m.plant_id WHERE m.kind = 'mix'
)
SELECT h.tenant, h.plant_code, h.mix_code
FROM heads h
WHERE coalesce(lower(trim(h.mix_inactive, ' ' || chr(160))) IN ('yes', 'y', 'true', '1'), false)
  AND NOT EXISTS (SELECT 1 FROM cat c WHERE c.tenant = h.tenant AND c.pk = h.pk AND c.mk = h.mk)
