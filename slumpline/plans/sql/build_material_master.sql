-- One master row per tenant and item code: the first-arrived row's fields, gravity from the first sibling with SG >= 0.4 when needed.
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
)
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
