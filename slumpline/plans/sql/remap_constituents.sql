-- Recipe lines naming a material category instead of an item code, with the plant's first item of that category.
WITH plant_of AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS pk, lower(trim(name, ' ' || chr(160))) AS nk FROM catalog_plants
),
staged AS (
    SELECT s.*, lower(trim(s.plant_name, ' ' || chr(160))) AS nk, lower(trim(s.item_code, ' ' || chr(160))) AS ck, lower(trim(s.item_category_name, ' ' || chr(160))) AS catk FROM staged_materials s
),
lines AS (
    SELECT l.seq, l.tenant, l.material_item_code, lower(trim(l.material_item_code, ' ' || chr(160))) AS ik, p.nk
    FROM mix_lines l JOIN plant_of p ON p.tenant = l.tenant AND p.pk = lower(trim(l.plant_code, ' ' || chr(160)))
    WHERE trim(l.material_item_code, ' ' || chr(160)) <> ''
),
cand AS (
    SELECT l.seq, l.material_item_code AS old_code, arg_min_null(s.item_code, s.seq) AS new_code
    FROM lines l JOIN staged s ON s.tenant = l.tenant AND s.nk = l.nk AND s.catk = l.ik
    WHERE NOT EXISTS (SELECT 1 FROM staged x WHERE x.tenant = l.tenant AND x.nk = l.nk AND x.ck = l.ik)
    GROUP BY l.seq, l.material_item_code
)
SELECT seq, old_code, new_code FROM cand
