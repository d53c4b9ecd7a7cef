-- Master materials with gravity, liquid flag and moisture filled by family and type defaults.
WITH keyed AS (
    SELECT *, lower(trim(item_code, ' ' || chr(160))) AS k
    FROM staged_materials
    WHERE trim(item_code, ' ' || chr(160)) <> ''
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant, k ORDER BY seq) AS rn FROM keyed
),
good_sg AS (
    SELECT tenant, k, first(specific_gravity ORDER BY seq) AS sg
    FROM keyed WHERE specific_gravity >= 0.4
    GROUP BY tenant, k
),
master AS (
SELECT r.tenant,
       trim(r.item_code, ' ' || chr(160)) AS item_code,
       r.seq AS first_seq,
       r.trade_name,
       r.family_material_type_name,
       r.material_type_name,
       CASE WHEN r.specific_gravity >= 0.4 THEN r.specific_gravity ELSE coalesce(g.sg, r.specific_gravity) END AS specific_gravity,
       CASE WHEN coalesce(lower(trim(r.family_material_type_name, ' ' || chr(160))), '') = 'admixture & fiber'
            THEN r.moisture_pct ELSE 0.0 END AS moisture_pct,
       CASE WHEN coalesce(lower(trim(r.family_material_type_name, ' ' || chr(160))), '') = 'admixture & fiber'
            THEN r.is_liquid_admix ELSE 'No' END AS is_liquid_admix
FROM ranked r LEFT JOIN good_sg g ON g.tenant = r.tenant AND g.k = r.k
WHERE r.rn = 1
),
flags AS (
    SELECT *, lower(trim(family_material_type_name, ' ' || chr(160))) AS fam, coalesce(lower(trim(material_type_name, ' ' || chr(160))), '') AS typ FROM master
),
marked AS (
    SELECT *, (typ LIKE '%colour%' OR typ LIKE '%color%') AS colour, (typ LIKE '%fibre%' OR typ LIKE '%fiber%') AS fibre FROM flags
)
SELECT tenant, item_code,
       CASE WHEN specific_gravity >= 0.4 THEN specific_gravity
            WHEN colour THEN 1.5 WHEN fibre THEN 0.91 WHEN fam = 'admixture & fiber' THEN 1.0
            WHEN fam = 'aggregate' THEN 2.65 WHEN fam = 'cement' THEN 3.15 WHEN fam = 'mineral' THEN 2.6 WHEN fam = 'water' THEN 0.9982
       END AS specific_gravity,
       CASE WHEN fam = 'admixture & fiber' AND coalesce(lower(trim(is_liquid_admix)), '') NOT IN ('yes', 'no')
            THEN CASE WHEN colour OR fibre THEN 'No' ELSE 'Yes' END
            ELSE is_liquid_admix END AS is_liquid_admix,
       CASE WHEN fam = 'admixture & fiber' THEN coalesce(moisture_pct, 0.0) END AS moisture_pct
FROM marked
