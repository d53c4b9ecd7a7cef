-- Mix-sheet rows that can be batched: WaterTarget starts with a number above zero.
WITH hdr AS (
    SELECT tenant, source_file, list_transform(cells, lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')) AS names FROM sheet_rows WHERE row_num = 0
),
mix_files AS (
    SELECT * FROM hdr WHERE list_contains(names, 'MixId') AND list_contains(names, 'Name')
),
rows AS (
    SELECT s.tenant, s.source_file, s.row_num, s.cells, f.names
    FROM sheet_rows s JOIN mix_files f ON f.tenant = s.tenant AND f.source_file = s.source_file
    WHERE s.row_num >= 1
),
w AS (
    SELECT tenant, source_file, row_num, regexp_replace(coalesce(cells[list_position(names, 'MixId')], ''), '^\s+|\s+$', '', 'g') AS mix_id,
           TRY_CAST(nullif(regexp_extract(regexp_replace(coalesce(cells[list_position(names, 'WaterTarget')], ''), '^\s+|\s+$', '', 'g'), '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))', 1), '') AS DOUBLE) AS water_target
    FROM rows
)
SELECT * FROM w WHERE water_target > 0
