-- One shared item per code and kind: materials from their last staged row, mixes from their first line.
WITH mats AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant, lower(trim(item_code, ' ' || chr(160))) ORDER BY seq DESC) AS rn
        FROM staged_materials WHERE trim(item_code, ' ' || chr(160)) <> ''
    ) WHERE rn = 1
),
mixes AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant, lower(trim(mix_code, ' ' || chr(160))) ORDER BY seq) AS rn
        FROM mix_lines WHERE trim(mix_code, ' ' || chr(160)) <> ''
    ) WHERE rn = 1
),
items AS (
    SELECT tenant, trim(item_code, ' ' || chr(160)) AS item_code, 'material' AS kind, item_description AS description,
           CASE WHEN coalesce(trim(item_short_description, ' ' || chr(160)), '') <> '' THEN item_short_description ELSE item_description END AS short_description
    FROM mats
    UNION ALL
    SELECT tenant, trim(mix_code, ' ' || chr(160)), 'mix', mix_description,
           CASE WHEN coalesce(trim(mix_short_description, ' ' || chr(160)), '') <> '' THEN mix_short_description ELSE mix_description END
    FROM mixes
)
SELECT i.tenant, i.item_code, i.kind, i.description,
       CASE WHEN coalesce(t.item_master, false) THEN substr(i.short_description, 1, 16) ELSE i.short_description END AS short_description
FROM items i LEFT JOIN tenant_settings t ON t.tenant = i.tenant
