-- Lines with a blank mix code take the header of the nearest earlier line of their tenant that has one.
WITH marked AS (
    SELECT *, coalesce(trim(mix_code, ' ' || chr(160)), '') <> '' AS has_code FROM mix_lines
),
src AS (
    SELECT seq, tenant, has_code,
           last_value(CASE WHEN has_code THEN seq END IGNORE NULLS)
               OVER (PARTITION BY tenant ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS from_seq
    FROM marked
)
SELECT s.seq,
       CASE WHEN fill THEN h.mix_code ELSE l.mix_code END AS mix_code,
       CASE WHEN fill THEN h.mix_description ELSE l.mix_description END AS mix_description,
       CASE WHEN fill THEN h.strength ELSE l.strength END AS strength,
       CASE WHEN fill THEN h.air_content ELSE l.air_content END AS air_content,
       CASE WHEN fill THEN h.slump ELSE l.slump END AS slump,
       fill AS filled
FROM (SELECT *, (NOT has_code AND from_seq IS NOT NULL) AS fill FROM src) s
JOIN mix_lines l ON l.seq = s.seq
LEFT JOIN mix_lines h ON h.seq = s.from_seq
