-- Mixes that list an item more than once, with the spread of its quantities.
WITH k AS (
    SELECT *, lower(trim(plant_code, ' ' || chr(160))) AS pk, lower(trim(mix_code, ' ' || chr(160))) AS mk,
           lower(trim(material_item_code, ' ' || chr(160))) AS ik
    FROM mix_lines
),
heads AS (
    SELECT tenant, pk, mk, arg_min_null(seq, seq) AS head FROM k GROUP BY ALL
),
rep AS (
    SELECT tenant, pk, mk, ik, arg_min_null(trim(material_item_code, ' ' || chr(160)), seq) AS item_code, count(*) AS lines,
           max(quantity) - min(quantity) AS quantity_spread
    FROM k WHERE coalesce(ik, '') <> ''
    GROUP BY ALL HAVING count(*) > 1
)
SELECT h0.tenant, h0.plant_code, h0.mix_code, r.item_code, r.lines, r.quantity_spread
FROM rep r
JOIN heads h ON h.tenant = r.tenant AND h.pk IS NOT DISTINCT FROM r.pk AND h.mk IS NOT DISTINCT FROM r.mk
JOIN mix_lines h0 ON h0.seq = h.head
