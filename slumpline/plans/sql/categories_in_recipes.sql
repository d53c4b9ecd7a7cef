-- Material categories of staged items that some recipe line uses, with the number of used items.
WITH used AS (
    SELECT DISTINCT tenant, lower(trim(material_item_code, ' ' || chr(160))) AS k FROM mix_lines
    WHERE trim(material_item_code, ' ' || chr(160)) <> ''
),
rows AS (
    SELECT s.*, lower(trim(s.item_code, ' ' || chr(160))) AS ck FROM staged_materials s
    WHERE EXISTS (SELECT 1 FROM used u WHERE u.tenant = s.tenant AND u.k = lower(trim(s.item_code, ' ' || chr(160))))
      AND trim(s.item_category_name, ' ' || chr(160)) <> ''
)
SELECT tenant, arg_min_null(trim(item_category_name, ' ' || chr(160)), seq) AS category, count(DISTINCT ck) AS used_items
FROM rows GROUP BY tenant, lower(trim(item_category_name, ' ' || chr(160)))
