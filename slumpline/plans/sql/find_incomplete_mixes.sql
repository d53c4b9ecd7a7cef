-- Mix lines lacking air or slump ranges or a plausible design strength.
WITH l AS (
    SELECT m.*, coalesce(upper(t.unit_system) = 'US', true) AS us FROM mix_lines m LEFT JOIN tenant_settings t ON t.tenant = m.tenant
)
SELECT seq, 'no_air_range' AS reason FROM l WHERE min_air_content IS NULL AND max_air_content IS NULL
UNION ALL SELECT seq, 'no_slump_range' FROM l WHERE min_slump IS NULL AND max_slump IS NULL
UNION ALL SELECT seq, 'strength_missing' FROM l WHERE strength IS NULL
UNION ALL SELECT seq, 'strength_implausible' FROM l WHERE strength = 1 OR (us AND strength < 100)
UNION ALL SELECT seq, 'flex_without_strength' FROM l WHERE strength IS NULL AND lower(mix_description) LIKE '%flex%'
