-- Accept or reject each staged mix as a whole, with the first failed reason.
WITH plant_of AS (
    SELECT tenant, lower(trim(code, ' ' || chr(160))) AS pk, min(plant_id) AS plant_id, arg_min_null(yard_id, plant_id) AS yard_id
    FROM catalog_plants WHERE kind = 'plant' GROUP BY ALL
),
usable AS (
    SELECT tenant, plant_id, material_id, family_id, lower(trim(item_code, ' ' || chr(160))) AS ik
    FROM catalog_materials WHERE NOT inactive AND allowed_in_recipes AND trim(item_code, ' ' || chr(160)) <> ''
),
resolved AS (
    SELECT * FROM (
        SELECT p.tenant, p.pk, u.ik, u.family_id,
               row_number() OVER (PARTITION BY p.tenant, p.pk, u.ik ORDER BY (u.plant_id <> p.plant_id), u.material_id DESC) AS rn
        FROM plant_of p JOIN usable u ON u.tenant = p.tenant AND (u.plant_id = p.plant_id OR u.plant_id = p.yard_id)
    ) WHERE rn = 1
),
lines AS (
    SELECT l.*, lower(trim(l.plant_code, ' ' || chr(160))) AS pk, lower(trim(l.mix_code, ' ' || chr(160))) AS mk, lower(trim(l.material_item_code, ' ' || chr(160))) AS ik,
           lower(trim(l.quantity_unit_name, ' ' || chr(160))) AS unit
    FROM mix_lines l
),
fam AS (
    SELECT l.*, r.family_id, r.ik IS NOT NULL AS resolved FROM lines l
    LEFT JOIN resolved r ON r.tenant = l.tenant AND r.pk = l.pk AND r.ik = l.ik
),
rep AS (
    SELECT tenant, pk, mk, max(n) > 1 AS repeated FROM (
        SELECT tenant, pk, mk, ik, count(*) AS n FROM lines WHERE coalesce(ik, '') <> '' GROUP BY ALL
    ) GROUP BY ALL
),
per_mix AS (
    SELECT tenant, pk, mk, min(seq) AS head,
           bool_and(resolved) AS all_resolved,
           bool_or(family_id = 3) AS has_admix,
           coalesce(sum(CASE WHEN family_id IN (2, 4) THEN quantity END), 0) AS cm,
           coalesce(sum(CASE WHEN family_id = 2 THEN quantity END), 0) AS c,
           bool_or(family_id = 3 AND unit = 'oz/cwt c') AS oz_c
    FROM fam GROUP BY tenant, pk, mk
)
SELECT h.tenant, h.plant_code, h.mix_code,
       reason IS NULL AS accepted, reason
FROM (
    SELECT m.*,
           CASE
               WHEN NOT EXISTS (SELECT 1 FROM plant_of p WHERE p.tenant = m.tenant AND p.pk = m.pk) THEN 'plant_unknown'
               WHEN coalesce(m.mk, '') = '' THEN 'code_blank'
               WHEN coalesce(r.repeated, false) THEN 'item_repeated'
               WHEN NOT m.all_resolved THEN 'item_unresolved'
               WHEN m.has_admix AND NOT (m.cm > 0) THEN 'no_binder'
               WHEN m.oz_c AND NOT (m.c > 0) THEN 'no_cement'
           END AS reason
    FROM per_mix m LEFT JOIN rep r ON r.tenant = m.tenant AND r.pk IS NOT DISTINCT FROM m.pk AND r.mk IS NOT DISTINCT FROM m.mk
) x JOIN mix_lines h ON h.seq = x.head
