-- One family per material file: its first data row's type cell, else keywords in its header, else Material.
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
)
SELECT tenant, source_file, family, source FROM families
