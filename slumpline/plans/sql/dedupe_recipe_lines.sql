-- Which recipe lines survive de-duplication: first per mix and item code, or first among zero-quantity lines only.
WITH k AS (
    SELECT seq, tenant, quantity,
           lower(trim(plant_code, ' ' || chr(160))) AS pk,
           lower(trim(mix_code, ' ' || chr(160))) AS mk,
           lower(trim(material_item_code, ' ' || chr(160))) AS ik
    FROM mix_lines
),
r AS (
    SELECT *,
           row_number() OVER (PARTITION BY tenant, pk, mk, ik ORDER BY seq) AS rn_all,
           row_number() OVER (PARTITION BY tenant, pk, mk, ik, quantity = 0 ORDER BY seq) AS rn_zero
    FROM k
)
SELECT seq,
       CASE WHEN coalesce(ik, '') = '' THEN true ELSE rn_all = 1 END AS kept_all,
       CASE WHEN coalesce(ik, '') = '' THEN true WHEN quantity = 0 THEN rn_zero = 1 ELSE true END AS kept_zero_only
FROM r
