-- Recipe lines per quantity unit for each tenant, flagging units counted per each.
WITH u AS (
    SELECT tenant, seq, nullif(lower(trim(quantity_unit_name, ' ' || chr(160))), '') AS k, trim(quantity_unit_name, ' ' || chr(160)) AS unit
    FROM mix_lines
)
SELECT tenant, CASE WHEN k IS NULL THEN NULL ELSE arg_min_null(unit, seq) END AS unit, count(*) AS lines,
       coalesce(k IN ('ea', 'each'), false) AS is_each
FROM u GROUP BY tenant, k
