-- Trade names made unique within each plant in two passes, then kept clear of catalog names held by other items.
WITH s AS (
    SELECT seq, tenant, lower(trim(plant_name, ' ' || chr(160))) AS pk, trade_name AS orig, item_code, coalesce(trim(trade_name, ' ' || chr(160)), '') = '' AS blank_name
    FROM staged_materials
),
p1 AS (
    SELECT *, CASE WHEN NOT blank_name AND row_number() OVER (PARTITION BY tenant, pk, lower(trim(orig, ' ' || chr(160))) ORDER BY seq) > 1 THEN item_code ELSE orig END AS n1
    FROM s
),
p2 AS (
    SELECT *, CASE WHEN coalesce(trim(n1, ' ' || chr(160)), '') <> '' AND row_number() OVER (PARTITION BY tenant, pk, lower(trim(n1, ' ' || chr(160))) ORDER BY seq DESC) > 1 THEN item_code ELSE n1 END AS n2
    FROM p1
),
cat AS (
    SELECT DISTINCT c.tenant, lower(trim(p.name, ' ' || chr(160))) AS pk, lower(trim(c.trade_name, ' ' || chr(160))) AS nk, lower(trim(c.item_code, ' ' || chr(160))) AS ck
    FROM catalog_materials c JOIN catalog_plants p ON p.plant_id = c.plant_id
),
fin AS (
    SELECT p2.*,
           CASE WHEN coalesce(trim(n2, ' ' || chr(160)), '') <> '' AND EXISTS (
                    SELECT 1 FROM cat WHERE cat.tenant = p2.tenant AND cat.pk = p2.pk AND cat.nk = lower(trim(p2.n2, ' ' || chr(160)))
                      AND cat.ck IS DISTINCT FROM lower(trim(p2.item_code, ' ' || chr(160))))
                THEN item_code ELSE n2 END AS final
    FROM p2
)
SELECT seq, final AS trade_name, final IS DISTINCT FROM orig AS changed FROM fin
