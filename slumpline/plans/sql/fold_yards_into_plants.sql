-- Where every yard of a tenant serves exactly one plant, each yard material moves to that plant.
WITH yards AS (
    SELECT y.tenant, y.plant_id AS yard_id, (SELECT count(*) FROM catalog_plants p WHERE p.tenant = y.tenant AND p.yard_id = y.plant_id AND p.kind = 'plant') AS served
    FROM catalog_plants y WHERE y.kind = 'yard'
),
foldable AS (
    SELECT tenant FROM yards GROUP BY tenant HAVING bool_and(served = 1)
),
target AS (
    SELECT y.tenant, y.yard_id, (SELECT min(p.plant_id) FROM catalog_plants p WHERE p.tenant = y.tenant AND p.yard_id = y.yard_id AND p.kind = 'plant') AS plant_id
    FROM yards y WHERE y.tenant IN (SELECT tenant FROM foldable)
)
SELECT m.material_id, t.plant_id AS new_plant_id
FROM catalog_materials m JOIN target t ON t.tenant = m.tenant AND t.yard_id = m.plant_id
