-- Plant and item pairs used by recipes that the usable catalog lacks, with whether staging has them.
WITH pairs AS (
    SELECT tenant, lower(trim(plant_code, ' ' || chr(160))) AS pk, lower(trim(material_item_code, ' ' || chr(160))) AS ik,
           arg_min_null(plant_code, seq) AS plant_code, arg_min_null(trim(material_item_code, ' ' || chr(160)), seq) AS item_code, count(*) AS lines
    FROM mix_lines
    WHERE trim(material_item_code, ' ' || chr(160)) <> ''
    GROUP BY ALL
),
plant_of AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS pk, arg_min_null(plant_id, plant_id) AS plant_id,
           arg_min_null(yard_id, plant_id) AS yard_id, arg_min_null(lower(trim(name, ' ' || chr(160))), plant_id) AS name_key
    FROM catalog_plants WHERE kind = 'plant' GROUP BY ALL
),
staged AS (
    SELECT DISTINCT tenant, lower(trim(plant_name, ' ' || chr(160))) AS nk, lower(trim(item_code, ' ' || chr(160))) AS ik
    FROM staged_materials
),
usable AS (
    SELECT DISTINCT tenant, plant_id, lower(trim(item_code, ' ' || chr(160))) AS ik
    FROM catalog_materials WHERE NOT inactive AND allowed_in_recipes
)
SELECT p.tenant, p.plant_code, p.item_code,
       EXISTS (SELECT 1 FROM staged s WHERE s.tenant = p.tenant AND s.ik = p.ik AND (s.nk = 'all' OR s.nk = pl.name_key)) AS in_staging,
       p.lines
FROM pairs p LEFT JOIN plant_of pl ON pl.tenant = p.tenant AND pl.pk = p.pk
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.tenant = p.tenant AND u.ik = p.ik AND (u.plant_id = pl.plant_id OR u.plant_id = pl.yard_id))
