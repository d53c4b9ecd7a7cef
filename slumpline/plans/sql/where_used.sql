-- First 100-row page of the recipe lines that use item AGG-12, in tenant, plant, mix and arrival order.
WITH hits AS (
    SELECT seq,
           row_number() OVER (ORDER BY tenant, coalesce(plant_code, ''), coalesce(mix_code, ''), seq) AS position
    FROM mix_lines
    WHERE lower(trim(material_item_code, ' ' || chr(160))) = 'agg-12'
)
SELECT seq, position FROM hits WHERE position BETWEEN 1 AND 100
