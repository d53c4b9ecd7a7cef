-- Minimum, design and maximum air of each mix-sheet data row, from its AirFactor text.
WITH hdr AS (
    SELECT tenant, source_file, list_transform(cells, lambda c: trim(c)) AS names
    FROM sheet_rows
    WHERE row_num = 0
),
mix_files AS (
    SELECT tenant, source_file, list_position(names, 'AirFactor') AS p
    FROM hdr
    WHERE list_contains(names, 'MixId') AND list_contains(names, 'Name')
),
cells AS (
    SELECT s.tenant, s.source_file, s.row_num,
           regexp_replace(coalesce(CASE WHEN f.p IS NOT NULL AND f.p <= len(s.cells) THEN s.cells[f.p] END, ''), '[%\s]', '', 'g') AS t
    FROM sheet_rows s JOIN mix_files f ON f.tenant = s.tenant AND f.source_file = s.source_file
    WHERE s.row_num >= 1
),
parsed AS (
    SELECT *,
           regexp_full_match(t, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)-[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') AS is_range,
           CAST(regexp_extract(t, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))-([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))$', 1) AS VARCHAR) AS lo_txt,
           CAST(regexp_extract(t, '^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))-([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))$', 2) AS VARCHAR) AS hi_txt,
           CASE WHEN regexp_full_match(t, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS x
    FROM cells
)
SELECT tenant, source_file, row_num,
       CASE WHEN is_range THEN TRY_CAST(lo_txt AS DOUBLE) WHEN x IS NOT NULL THEN greatest(0.0, x - 1.5) END AS air_min,
       CASE WHEN is_range THEN (TRY_CAST(lo_txt AS DOUBLE) + TRY_CAST(hi_txt AS DOUBLE)) / 2 ELSE x END AS air_design,
       CASE WHEN is_range THEN TRY_CAST(hi_txt AS DOUBLE) WHEN x IS NOT NULL THEN least(100.0, x + 1.5) END AS air_max
FROM parsed
