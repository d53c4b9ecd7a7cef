-- Mix codes that carry more than one description across plants.
WITH d AS (
    SELECT tenant, lower(trim(mix_code, ' ' || chr(160))) AS mk, trim(mix_code, ' ' || chr(160)) AS code, seq,
           trim(mix_description, ' ' || chr(160)) AS descr
    FROM mix_lines
    WHERE trim(mix_code, ' ' || chr(160)) <> '' AND trim(mix_description, ' ' || chr(160)) <> ''
),
firsts AS (
    SELECT tenant, mk, lower(descr) AS dk, arg_min_null(descr, seq) AS descr FROM d GROUP BY ALL
),
codes AS (
    SELECT tenant, mk, arg_min_null(code, seq) AS code FROM d GROUP BY ALL
)
SELECT f.tenant, c.code AS mix_code, count(*) AS n_descriptions, min(f.descr) AS least, max(f.descr) AS greatest
FROM firsts f JOIN codes c ON c.tenant = f.tenant AND c.mk = f.mk
GROUP BY f.tenant, f.mk, c.code
HAVING count(*) > 1
