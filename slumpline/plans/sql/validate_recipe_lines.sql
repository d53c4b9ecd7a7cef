-- Broken rules per recipe line: blank item, null or negative quantity, unknown unit, item repeated in its mix.
WITH k AS (
    SELECT *,
           lower(trim(plant_code, ' ' || chr(160))) AS pk, lower(trim(mix_code, ' ' || chr(160))) AS mk,
           lower(trim(material_item_code, ' ' || chr(160))) AS ik,
           lower(trim(quantity_unit_name, ' ' || chr(160))) AS unit
    FROM mix_lines
),
c AS (
    SELECT *, count(*) OVER (PARTITION BY tenant, pk, mk, ik) AS n FROM k
),
rules AS (
    SELECT seq, 'item_blank' AS rule FROM c WHERE coalesce(ik, '') = ''
    UNION ALL SELECT seq, 'quantity_null' FROM c WHERE quantity IS NULL
    UNION ALL SELECT seq, 'quantity_negative' FROM c WHERE quantity < 0
    UNION ALL SELECT seq, 'unit_unknown' FROM c WHERE coalesce(unit, '') NOT IN (
        'lb', 'pounds', 'kg', 'kilograms', 'kg/m^3', 'gr', 'oz', 'lq oz', 'ounces', 'fluid oz', 'fl oz', 'fo',
        'gl', 'ga', 'gal', 'gallons', 'cy', 'cyd', 'cubic yards', 'l', 'lt', 'li', 'liters', 'litre',
        'ml', 'ml-liter', 'milliliters', 'ml/m3', 'ml/m^3', 'cc', 'per cubic yard', 'ds', 'bg', 'bag', 'bags', 'ea', 'each')
    UNION ALL SELECT seq, 'item_repeated' FROM c WHERE coalesce(ik, '') <> '' AND n > 1
)
SELECT seq, rule FROM rules
