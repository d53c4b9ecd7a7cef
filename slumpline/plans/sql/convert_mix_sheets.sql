-- Mix-import rows: one per plant (01, 02, 03, 05, 06), batchable mix-sheet row and constituent, item codes from the lookup file.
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
slots AS (
    SELECT tenant, source_file, row_num, 1 AS slot, 'Aggregate' AS family, regexp_replace(coalesce(cells[list_position(names, 'Agg1Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Agg1Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Agg1Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'kg/m^3' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 2 AS slot, 'Aggregate' AS family, regexp_replace(coalesce(cells[list_position(names, 'Agg2Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Agg2Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Agg2Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'kg/m^3' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 3 AS slot, 'Aggregate' AS family, regexp_replace(coalesce(cells[list_position(names, 'Agg3Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Agg3Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Agg3Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'kg/m^3' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 4 AS slot, 'Aggregate' AS family, regexp_replace(coalesce(cells[list_position(names, 'Agg4Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Agg4Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Agg4Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'kg/m^3' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 5 AS slot, 'Aggregate' AS family, regexp_replace(coalesce(cells[list_position(names, 'Agg5Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Agg5Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Agg5Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'kg/m^3' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 6 AS slot, 'Aggregate' AS family, regexp_replace(coalesce(cells[list_position(names, 'Agg6Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Agg6Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Agg6Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'kg/m^3' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 7 AS slot, 'Cement' AS family, regexp_replace(coalesce(cells[list_position(names, 'Cem1Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Cem1Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Cem1Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'kg/m^3' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 8 AS slot, 'Cement' AS family, regexp_replace(coalesce(cells[list_position(names, 'Cem2Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Cem2Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Cem2Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'kg/m^3' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 9 AS slot, 'Cement' AS family, regexp_replace(coalesce(cells[list_position(names, 'Cem3Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Cem3Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Cem3Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'kg/m^3' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 10 AS slot, 'Cement' AS family, regexp_replace(coalesce(cells[list_position(names, 'Cem4Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Cem4Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Cem4Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'kg/m^3' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 11 AS slot, 'Admixture' AS family, regexp_replace(coalesce(cells[list_position(names, 'Adm1Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Adm1Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Adm1Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'mL/100kg CM' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 12 AS slot, 'Admixture' AS family, regexp_replace(coalesce(cells[list_position(names, 'Adm2Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Adm2Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Adm2Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'mL/100kg CM' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 13 AS slot, 'Admixture' AS family, regexp_replace(coalesce(cells[list_position(names, 'Adm3Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Adm3Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Adm3Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'mL/100kg CM' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 14 AS slot, 'Admixture' AS family, regexp_replace(coalesce(cells[list_position(names, 'Adm4Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Adm4Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Adm4Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'mL/100kg CM' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 15 AS slot, 'Admixture' AS family, regexp_replace(coalesce(cells[list_position(names, 'Adm5Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Adm5Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Adm5Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'mL/100kg CM' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 16 AS slot, 'Admixture' AS family, regexp_replace(coalesce(cells[list_position(names, 'Adm6Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Adm6Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Adm6Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'mL/100kg CM' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 17 AS slot, 'Admixture' AS family, regexp_replace(coalesce(cells[list_position(names, 'Adm7Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Adm7Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Adm7Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'mL/100kg CM' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 18 AS slot, 'Admixture' AS family, regexp_replace(coalesce(cells[list_position(names, 'Adm8Id')], ''), '^\s+|\s+$', '', 'g') AS item_id, regexp_replace(coalesce(cells[list_position(names, 'Adm8Name')], ''), '^\s+|\s+$', '', 'g') AS item_name, regexp_replace(coalesce(cells[list_position(names, 'Adm8Target')], ''), '^\s+|\s+$', '', 'g') AS target, 'mL/100kg CM' AS unit FROM rows
    UNION ALL SELECT tenant, source_file, row_num, 19, 'Water', 'WATER', 'Water', regexp_replace(coalesce(cells[list_position(names, 'WaterTarget')], ''), '^\s+|\s+$', '', 'g'), 'L' FROM rows
),
kept AS (
    SELECT * FROM slots
    WHERE item_id <> '' AND target <> '' AND coalesce(TRY_CAST(target AS DOUBLE) <> 0, true)
),
lk_hdr AS (
    SELECT tenant, list_transform(cells, lambda c: coalesce(c, '')) AS names FROM sheet_rows
    WHERE row_num = 0 AND source_file = 'MaterialImport-Converted.xlsx'
),
lk_pos AS (
    SELECT tenant,
           list_position(list_transform(names, lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')), 'Material Type (Required)') AS tp,
           list_position(list_transform(names, lambda c: contains(c, 'Production Item Code')), true) AS cp
    FROM lk_hdr
),
lk_rows AS (
    SELECT s.tenant, s.row_num, regexp_replace(coalesce(s.cells[p.tp], ''), '^\s+|\s+$', '', 'g') AS mtype, regexp_replace(coalesce(s.cells[p.cp], ''), '^\s+|\s+$', '', 'g') AS code
    FROM sheet_rows s JOIN lk_pos p ON p.tenant = s.tenant
    WHERE s.source_file = 'MaterialImport-Converted.xlsx' AND s.row_num >= 1 AND p.tp IS NOT NULL AND p.cp IS NOT NULL
),
lookup AS (
    SELECT tenant, mtype, arg_min_null(code, row_num) AS code FROM lk_rows WHERE mtype <> '' AND code <> '' GROUP BY ALL
),
heads AS (
    SELECT tenant, source_file, row_num,
           regexp_replace(coalesce(cells[list_position(names, 'MixId')], ''), '^\s+|\s+$', '', 'g') AS mix_name, regexp_replace(coalesce(cells[list_position(names, 'Name')], ''), '^\s+|\s+$', '', 'g') AS description, regexp_replace(coalesce(cells[list_position(names, 'ExternalId')], ''), '^\s+|\s+$', '', 'g') AS item_category,
           regexp_replace(coalesce(cells[list_position(names, 'AirFactor')], ''), '^\s+|\s+$', '', 'g') AS air_txt, regexp_replace(coalesce(cells[list_position(names, 'Slump')], ''), '^\s+|\s+$', '', 'g') AS slump_txt, regexp_replace(coalesce(cells[list_position(names, 'WaterTarget')], ''), '^\s+|\s+$', '', 'g') AS water_txt,
           TRY_CAST(nullif(regexp_extract(regexp_replace(coalesce(cells[list_position(names, 'WaterTarget')], ''), '^\s+|\s+$', '', 'g'), '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))', 1), '') AS DOUBLE) AS water_target
    FROM rows
),
batchable AS (SELECT * FROM heads WHERE water_target > 0),
plants(plant_code, plant_order) AS (VALUES ('01', 1), ('02', 2), ('03', 3), ('05', 4), ('06', 5))
SELECT k.tenant, k.source_file, k.row_num, p.plant_code, CAST(k.slot AS INTEGER) AS slot,
       b.mix_name, b.description, b.item_category, CAST(28 AS INTEGER) AS strength_age,
       TRY_CAST(nullif(regexp_extract(b.description, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))', 1), '') AS DOUBLE) AS strength,
       CASE WHEN b.air_txt = '' OR TRY_CAST(b.air_txt AS DOUBLE) = 0 THEN NULL ELSE b.air_txt END AS air,
       coalesce(
           TRY_CAST(nullif(regexp_extract(b.slump_txt, '''([0-9]+(?:\.[0-9]+)?)''mm', 1), '') AS DOUBLE),
           TRY_CAST(nullif(regexp_extract(b.slump_txt, '(?i)slump ([0-9]+(?:\.[0-9]+)?)mm', 1), '') AS DOUBLE),
           TRY_CAST(nullif(regexp_extract(b.slump_txt, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))', 1), '') AS DOUBLE)
       ) AS slump,
       b.water_txt AS max_water,
       coalesce(l.code, k.item_id) AS item_code, k.item_name AS item_description, k.target AS quantity,
       CASE WHEN k.family IN ('Aggregate', 'Cement') THEN 'kg/m^3' WHEN k.family = 'Admixture' THEN 'mL/100kg CM' ELSE 'L' END AS unit_name
FROM kept k
JOIN batchable b ON b.tenant = k.tenant AND b.source_file = k.source_file AND b.row_num = k.row_num
LEFT JOIN lookup l ON l.tenant = k.tenant AND l.mtype = k.item_name
CROSS JOIN plants p
