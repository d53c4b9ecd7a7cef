-- Lines of mixes the catalog already holds, with header fields cleared so a load changes mainly the recipe.
WITH cat AS (
    SELECT DISTINCT m.tenant, lower(trim(p.code, ' ' || chr(160))) AS pk, lower(trim(m.name, ' ' || chr(160))) AS mk
    FROM catalog_mixes m JOIN catalog_plants p ON p.plant_id = m.plant_id WHERE m.kind = 'mix'
),
l AS (
    SELECT *, EXISTS (SELECT 1 FROM cat c WHERE c.tenant = mix_lines.tenant AND c.pk = lower(trim(mix_lines.plant_code, ' ' || chr(160))) AND c.mk = lower(trim(mix_lines.mix_code, ' ' || chr(160)))) AS existing
    FROM mix_lines
)
SELECT seq, existing,
       CASE WHEN existing THEN NULL ELSE mix_description END AS mix_description,
       CASE WHEN existing THEN NULL ELSE strength END AS strength,
       CASE WHEN existing THEN NULL ELSE air_content END AS air_content,
       CASE WHEN existing THEN NULL ELSE dosage_quantity END AS dosage_quantity,
       CASE WHEN existing THEN NULL ELSE sort_number END AS sort_number
FROM l
