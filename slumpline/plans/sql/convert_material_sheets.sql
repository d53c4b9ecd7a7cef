-- Material-import rows from each tenant's material sheets: one per plant and named row, family from the file.
WITH hdr AS (
    SELECT tenant, source_file, cells, list_transform(cells, lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')) AS names FROM sheet_rows WHERE row_num = 0
),
files AS (
    SELECT * FROM hdr WHERE NOT list_contains(names, 'MixId') AND source_file <> 'MaterialImport-Converted.xlsx'
),
first_rows AS (
    SELECT f.tenant, f.source_file, f.names, s.cells FROM files f
    LEFT JOIN sheet_rows s ON s.tenant = f.tenant AND s.source_file = f.source_file AND s.row_num = 1
),
typed AS (
    SELECT tenant, source_file, names,
           coalesce(nullif(regexp_replace(coalesce(cells[list_position(names, 'Type')], ''), '^\s+|\s+$', '', 'g'), ''),
                    nullif(regexp_replace(coalesce(cells[list_position(names, 'MaterialType')], ''), '^\s+|\s+$', '', 'g'), ''),
                    nullif(regexp_replace(coalesce(cells[list_position(names, 'Family')], ''), '^\s+|\s+$', '', 'g'), '')) AS row_family,
           lower(array_to_string(list_transform(names, lambda c: coalesce(c, '')), ' ')) AS header_text
    FROM first_rows
),
families AS (
    SELECT tenant, source_file, names,
           coalesce(row_family,
               CASE WHEN header_text LIKE '%admix%' OR header_text LIKE '%fiber%' THEN 'Admixture & Fiber'
                    WHEN header_text LIKE '%aggregate%' OR header_text LIKE '%sand%' OR header_text LIKE '%stone%' THEN 'Aggregate'
                    WHEN header_text LIKE '%cement%' OR header_text LIKE '%slag%' THEN 'Cement'
                    ELSE 'Material' END) AS family,
           CASE WHEN row_family IS NOT NULL THEN 'row'
                WHEN header_text LIKE '%admix%' OR header_text LIKE '%fiber%' OR header_text LIKE '%aggregate%' OR header_text LIKE '%sand%'
                     OR header_text LIKE '%stone%' OR header_text LIKE '%cement%' OR header_text LIKE '%slag%' THEN 'header'
                ELSE 'default' END AS source
    FROM typed
),
rows AS (
    SELECT s.tenant, s.source_file, s.row_num, f.family,
           regexp_replace(CASE WHEN list_contains(f.names, 'Name') THEN coalesce(s.cells[list_position(f.names, 'Name')], '') ELSE coalesce(s.cells[list_position(f.names, 'name')], '') END, '^\s+|\s+$', '', 'g') AS name,
           coalesce(nullif(regexp_replace(coalesce(s.cells[list_position(f.names, 'Id')], ''), '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(coalesce(s.cells[list_position(f.names, 'ID')], ''), '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(coalesce(s.cells[list_position(f.names, 'id')], ''), '^\s+|\s+$', '', 'g'), ''), s.cells[1]) AS item_code,
           TRY_CAST(nullif(regexp_replace(CASE WHEN list_contains(f.names, 'SpecificGravity') THEN coalesce(s.cells[list_position(f.names, 'SpecificGravity')], '') ELSE coalesce(s.cells[list_position(f.names, 'Specific Gravity')], '') END, '^\s+|\s+$', '', 'g'), '') AS DOUBLE) AS sg_raw
    FROM sheet_rows s JOIN families f ON f.tenant = s.tenant AND f.source_file = s.source_file
    WHERE s.row_num >= 1
),
plants(plant_code, plant_order) AS (VALUES ('01', 1), ('02', 2), ('03', 3), ('05', 4), ('06', 5))
SELECT r.tenant, r.source_file, r.row_num, p.plant_code, r.name AS trade_name, r.family, r.name AS material_type,
       CASE WHEN r.sg_raw IS NULL OR r.sg_raw = 0 THEN 1.0 ELSE r.sg_raw END AS sg,
       CASE WHEN r.family = 'Admixture & Fiber' THEN 'Yes' ELSE 'No' END AS is_liquid,
       r.item_code, r.name AS description, substr(r.name, 1, 10) AS short_description
FROM rows r CROSS JOIN plants p
WHERE r.name <> ''
