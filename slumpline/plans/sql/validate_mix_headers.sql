-- Range and consistency rules on mix lines and on each mix header.
WITH l AS (
    SELECT m.*, lower(trim(m.plant_code, ' ' || chr(160))) AS pk, lower(trim(m.mix_code, ' ' || chr(160))) AS mk, coalesce(upper(t.unit_system) = 'US', false) AS us,
           row_number() OVER (PARTITION BY m.tenant, lower(trim(m.plant_code, ' ' || chr(160))), lower(trim(m.mix_code, ' ' || chr(160))) ORDER BY m.seq) AS rn
    FROM mix_lines m LEFT JOIN tenant_settings t ON t.tenant = m.tenant
),
h AS (
    SELECT *, CASE WHEN us THEN 50.0 ELSE 1270.0 END AS top FROM l WHERE rn = 1
),
codes AS (
    SELECT DISTINCT tenant, lower(trim(code, ' ' || chr(160))) AS pk FROM catalog_plants WHERE kind = 'plant'
),
rules AS (
    SELECT seq, 'plant_blank' AS rule FROM l WHERE coalesce(trim(plant_code, ' ' || chr(160)), '') = ''
    UNION ALL SELECT seq, 'mix_code_blank' FROM l WHERE coalesce(trim(mix_code, ' ' || chr(160)), '') = ''
    UNION ALL SELECT seq, 'plant_unknown' FROM h WHERE NOT EXISTS (SELECT 1 FROM codes c WHERE c.tenant = h.tenant AND c.pk = h.pk)
    UNION ALL SELECT seq, 'age_range' FROM h WHERE strength_age <= 0
    UNION ALL SELECT seq, 'strength_range' FROM h WHERE strength <= 0
    UNION ALL SELECT seq, 'air_range' FROM h WHERE NOT (air_content BETWEEN 0 AND 50) OR NOT (min_air_content BETWEEN 0 AND 50) OR NOT (max_air_content BETWEEN 0 AND 50)
    UNION ALL SELECT seq, 'slump_range' FROM h WHERE slump <= 0 OR slump > top OR NOT (min_slump BETWEEN 0 AND top) OR NOT (max_slump BETWEEN 0 AND top)
    UNION ALL SELECT seq, 'air_order' FROM h WHERE min_air_content IS NOT NULL AND air_content IS NOT NULL AND max_air_content IS NOT NULL
        AND NOT (min_air_content <= air_content AND air_content <= max_air_content)
    UNION ALL SELECT seq, 'slump_order' FROM h WHERE min_slump IS NOT NULL AND slump IS NOT NULL AND max_slump IS NOT NULL
        AND NOT (min_slump <= slump AND slump <= max_slump)
    UNION ALL SELECT seq, 'load_range' FROM h WHERE max_load_size <= 0 OR max_load_size > 1000
    UNION ALL SELECT seq, 'sack_range' FROM h WHERE sack_content <= 0 OR sack_content > 200
    UNION ALL SELECT seq, 'price_range' FROM h WHERE price < 0 OR price > 1000
    UNION ALL SELECT seq, 'sort_range' FROM l WHERE sort_number < 0 OR sort_number > 1000
)
SELECT seq, rule FROM rules
