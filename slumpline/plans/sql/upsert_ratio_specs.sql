-- Water-to-cement and water-to-cementitious limits per staged mix header.
WITH heads AS (
    SELECT * FROM (
        SELECT m.*, coalesce(upper(t.unit_system) = 'US', true) AS us,
               row_number() OVER (PARTITION BY m.tenant, lower(trim(m.plant_code, ' ' || chr(160))), lower(trim(m.mix_code, ' ' || chr(160))) ORDER BY m.seq) AS rn
        FROM mix_lines m LEFT JOIN tenant_settings t ON t.tenant = m.tenant
    ) WHERE rn = 1
)
SELECT tenant, plant_code, mix_code, 'wc' AS ratio, [5]::INTEGER[] AS numerator, [2]::INTEGER[] AS denominator,
       CASE WHEN min_wc_ratio >= 0 THEN min_wc_ratio END AS min_ratio, CASE WHEN max_wc_ratio >= 0 THEN max_wc_ratio END AS max_ratio
FROM heads WHERE min_wc_ratio >= 0 OR max_wc_ratio >= 0
UNION ALL
SELECT tenant, plant_code, mix_code, 'wcm', [5]::INTEGER[], [2, 4]::INTEGER[],
       CASE WHEN min_wcm_ratio >= 0 THEN min_wcm_ratio END, CASE WHEN max_wcm_ratio >= 0 THEN max_wcm_ratio END
FROM heads WHERE min_wcm_ratio >= 0 OR max_wcm_ratio >= 0
