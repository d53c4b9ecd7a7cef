-- Staged recipe lines shredded from nested XML mix items (first record of each item), header fields cleaned.
WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant, doc_kind, id ORDER BY record_id) AS rn FROM xml_items WHERE doc_kind = 'mix'
    ) WHERE rn = 1
),
locs AS (
    SELECT tenant, id, code, description, mix, unnest(locations) AS loc FROM firsts
),
lines AS (
    SELECT tenant, id, code, description, mix, loc.location_code AS location_code,
           unnest(loc.materials) AS m, generate_subscripts(loc.materials, 1) AS line_no
    FROM locs
)
SELECT tenant, id, location_code, CAST(line_no AS INTEGER) AS line_no, trim(code, ' ' || chr(160)) AS mix_code, description AS mix_description,
       CASE WHEN mix.strength > 0.1 THEN mix.strength END AS strength,
       CASE WHEN mix.days_to_strength IS NULL OR mix.days_to_strength <= 0.01 OR mix.days_to_strength >= 100 THEN 28.0 ELSE mix.days_to_strength END AS strength_age,
       CASE WHEN mix.percent_air_volume BETWEEN 0 AND 90 THEN mix.percent_air_volume END AS air_content,
       CASE WHEN regexp_full_match(trim(mix.slump), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(mix.slump) AS DOUBLE) END AS slump,
       CASE WHEN mix.maximum_water > 0.1 THEN mix.maximum_water END AS maximum_water,
       mix.water_cement_ratio AS max_wc_ratio,
       trim(m.code, ' ' || chr(160)) AS material_item_code,
       CASE WHEN m.quantity IS NULL OR m.quantity < 0 THEN 0.0 ELSE m.quantity END AS quantity,
       m.unit AS quantity_unit_name, m.dosage_quantity, m.sort AS sort_number
FROM lines
