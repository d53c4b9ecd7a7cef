-- Mixes whose staged inactive flag disagrees with the catalog's.
WITH heads AS (
    SELECT * FROM (
        SELECT *, lower(trim(plant_code, ' ' || chr(160))) AS pk, lower(trim(mix_code, ' ' || chr(160))) AS mk,
               row_number() OVER (PARTITION BY tenant, lower(trim(plant_code, ' ' || chr(160))), lower(trim(mix_code, ' ' || chr(160))) ORDER BY seq) AS rn
        FROM mix_lines
    ) WHERE rn = 1
),
cat AS (
    SELECT m.tenant, lower(trim(p.code, ' ' || chr(160))) AS pk, lower(trim(m.name, ' ' || chr(160))) AS mk,
           min(m.mix_id) AS mix_id, arg_min_null(m.inactive, m.mix_id) AS catalog_inactive
    FROM catalog_mixes m JOIN catalog_plants p ON p.plant_id = m.plant_id
    WHERE m.kind = 'mix'
    GROUP BY ALL
)
SELECT h.tenant, h.plant_code, h.mix_code, c.mix_id,
       coalesce(lower(trim(h.mix_inactive, ' ' || chr(160))) IN ('yes', 'y', 'true', '1'), false) AS staged_inactive,
       c.catalog_inactive
FROM heads h JOIN cat c ON c.tenant = h.tenant AND c.pk = h.pk AND c.mk = h.mk
WHERE coalesce(lower(trim(h.mix_inactive, ' ' || chr(160))) IN ('yes', 'y', 'true', '1'), false) <> c.catalog_inactive
