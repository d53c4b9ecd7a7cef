-- Material name checks: names equal to a mix code, types whose standard is inactive, names too long.
WITH mixes AS (
    SELECT DISTINCT tenant, lower(trim(mix_code, ' ' || chr(160))) AS mk FROM mix_lines WHERE trim(mix_code, ' ' || chr(160)) <> ''
),
types AS (
    SELECT lower(trim(name, ' ' || chr(160))) AS tk, bool_or(standard_active) AS any_active FROM material_types GROUP BY ALL
),
rules AS (
    SELECT s.seq, 'name_is_mix' AS rule FROM staged_materials s
    WHERE EXISTS (SELECT 1 FROM mixes m WHERE m.tenant = s.tenant AND (m.mk = lower(trim(s.item_code, ' ' || chr(160))) OR m.mk = lower(trim(s.trade_name, ' ' || chr(160)))))
    UNION ALL
    SELECT s.seq, 'type_inactive' FROM staged_materials s JOIN types t ON t.tk = lower(trim(s.material_type_name, ' ' || chr(160))) WHERE NOT t.any_active
    UNION ALL
    SELECT seq, 'trade_name_long' FROM staged_materials WHERE length(trade_name) > 70
    UNION ALL
    SELECT seq, 'source_name_long' FROM staged_materials WHERE length(manufacturer_source_name) > 50
)
SELECT seq, rule FROM rules
