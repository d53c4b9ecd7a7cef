-- One attachment link per mix and distinct file name, with its kind and order.
WITH heads AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant, lower(trim(plant_code, ' ' || chr(160))), lower(trim(mix_code, ' ' || chr(160))) ORDER BY seq) AS rn
        FROM mix_lines
    ) WHERE rn = 1
),
parts AS (
    SELECT h.seq, h.tenant, h.plant_code, h.mix_code, trim(p.part) AS part, p.i
    FROM heads h, LATERAL (SELECT unnest(string_split(h.attachment_file_names, ':')) AS part, generate_subscripts(string_split(h.attachment_file_names, ':'), 1) AS i) p
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY seq, lower(part) ORDER BY i) AS dup FROM parts WHERE part <> ''
)
SELECT tenant, plant_code, mix_code, part AS file_name, lower(right(part, 3)) AS kind,
       CAST(row_number() OVER (PARTITION BY seq ORDER BY part) AS INTEGER) AS stated_order
FROM kept WHERE dup = 1
