-- Air and slump ranges cleaned and filled around the design value, by unit system.
WITH s1 AS (
    SELECT l.seq, coalesce(upper(t.unit_system) = 'US', false) AS us,
           CASE WHEN l.air_content BETWEEN 0 AND 90 THEN l.air_content END AS air,
           CASE WHEN l.min_air_content BETWEEN 0 AND 100 THEN l.min_air_content END AS amin,
           CASE WHEN l.max_air_content BETWEEN 0 AND 100 THEN l.max_air_content END AS amax,
           CASE WHEN l.slump >= 0 THEN l.slump END AS slump,
           CASE WHEN l.min_slump >= 0 THEN l.min_slump END AS smin,
           CASE WHEN l.max_slump >= 0 THEN l.max_slump END AS smax
    FROM mix_lines l LEFT JOIN tenant_settings t ON t.tenant = l.tenant
),
s2 AS (
    SELECT seq, us, air, slump,
           CASE WHEN amin = 0 AND amax = 0 THEN NULL ELSE amin END AS amin,
           CASE WHEN amin = 0 AND amax = 0 THEN NULL ELSE amax END AS amax,
           CASE WHEN smin = 0 AND smax = 0 THEN NULL ELSE smin END AS smin,
           CASE WHEN smin = 0 AND smax = 0 THEN NULL ELSE smax END AS smax
    FROM s1
),
s3 AS (
    SELECT seq, us, air, slump,
           CASE WHEN amin IS NULL AND amax IS NULL AND air IS NOT NULL THEN air - 1.5 ELSE amin END AS amin,
           CASE WHEN amin IS NULL AND amax IS NULL AND air IS NOT NULL THEN air + 1.5 ELSE amax END AS amax,
           CASE WHEN smin IS NULL AND smax IS NULL AND slump IS NOT NULL THEN slump - CASE WHEN us THEN 2 ELSE 30 END ELSE smin END AS smin,
           CASE WHEN smin IS NULL AND smax IS NULL AND slump IS NOT NULL THEN slump + CASE WHEN us THEN 2 ELSE 30 END ELSE smax END AS smax,
           CASE WHEN us THEN 12 ELSE 305 END AS cap
    FROM s2
)
SELECT seq,
       air AS air_content,
       CASE WHEN amin <= 0.01 THEN 0.0 ELSE amin END AS min_air_content,
       CASE WHEN amax >= 99.9 THEN 100.0 ELSE amax END AS max_air_content,
       slump,
       CASE WHEN smin <= 0.01 THEN 0.0 ELSE smin END AS min_slump,
       CASE WHEN smax >= cap - 0.1 AND slump <= cap THEN CAST(cap AS DOUBLE) ELSE smax END AS max_slump
FROM s3
