-- Report texts per staged mix header: 28-day strength in MPa, and air and slump ranges (slump in mm).
WITH heads AS (
    SELECT * FROM (
        SELECT m.*, coalesce(upper(t.unit_system) = 'US', true) AS us,
               row_number() OVER (PARTITION BY m.tenant, lower(trim(m.plant_code, ' ' || chr(160))), lower(trim(m.mix_code, ' ' || chr(160))) ORDER BY m.seq) AS rn
        FROM mix_lines m LEFT JOIN tenant_settings t ON t.tenant = m.tenant
    ) WHERE rn = 1
)
SELECT tenant, plant_code, mix_code,
       CASE WHEN strength_age = 28 AND strength IS NOT NULL
            THEN CAST(CAST(CASE WHEN us THEN CAST(strength AS DECIMAL(20, 6)) * 0.006894757 ELSE CAST(strength AS DECIMAL(20, 6)) END AS DECIMAL(38, 15)) AS VARCHAR) END AS strength_text,
       CASE WHEN min_air_content IS NOT NULL AND max_air_content IS NOT NULL THEN CAST(CAST(CAST(min_air_content AS DECIMAL(20, 6)) AS DECIMAL(38, 2)) AS VARCHAR) || ' To ' || CAST(CAST(CAST(max_air_content AS DECIMAL(20, 6)) AS DECIMAL(38, 2)) AS VARCHAR)
            WHEN min_air_content IS NOT NULL THEN CAST(CAST(CAST(min_air_content AS DECIMAL(20, 6)) AS DECIMAL(38, 2)) AS VARCHAR)
            WHEN max_air_content IS NOT NULL THEN CAST(CAST(CAST(max_air_content AS DECIMAL(20, 6)) AS DECIMAL(38, 2)) AS VARCHAR) END AS air_text,
       CASE WHEN min_slump * CASE WHEN us THEN 25.4 ELSE 1.0 END IS NOT NULL AND max_slump * CASE WHEN us THEN 25.4 ELSE 1.0 END IS NOT NULL THEN CAST(CAST(CAST(min_slump AS DECIMAL(20, 6)) * CASE WHEN us THEN 25.4 ELSE 1.0 END AS DECIMAL(38, 2)) AS VARCHAR) || ' To ' || CAST(CAST(CAST(max_slump AS DECIMAL(20, 6)) * CASE WHEN us THEN 25.4 ELSE 1.0 END AS DECIMAL(38, 2)) AS VARCHAR)
            WHEN min_slump * CASE WHEN us THEN 25.4 ELSE 1.0 END IS NOT NULL THEN CAST(CAST(CAST(min_slump AS DECIMAL(20, 6)) * CASE WHEN us THEN 25.4 ELSE 1.0 END AS DECIMAL(38, 2)) AS VARCHAR)
            WHEN max_slump * CASE WHEN us THEN 25.4 ELSE 1.0 END IS NOT NULL THEN CAST(CAST(CAST(max_slump AS DECIMAL(20, 6)) * CASE WHEN us THEN 25.4 ELSE 1.0 END AS DECIMAL(38, 2)) AS VARCHAR) END AS slump_text
FROM heads
