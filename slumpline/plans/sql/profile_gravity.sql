-- Catalog materials per type: count, distinct gravities, and the mean gravity over the type's subtree.
WITH RECURSIVE down(root, node, seen) AS (
    SELECT type_id, type_id, [type_id] FROM (SELECT DISTINCT type_id FROM catalog_materials UNION SELECT type_id FROM material_types)
    UNION ALL
    SELECT d.root, t.type_id, list_append(d.seen, t.type_id)
    FROM down d JOIN material_types t ON t.parent_id = d.node
    WHERE NOT list_contains(d.seen, t.type_id)
),
pairs AS (SELECT DISTINCT root, node FROM down),
per AS (
    SELECT tenant, type_id, count(*) AS materials, count(DISTINCT round(sg, 3)) AS distinct_sg FROM catalog_materials GROUP BY ALL
)
SELECT p.tenant, p.type_id, p.materials, p.distinct_sg,
       (SELECT avg(m.sg) FROM catalog_materials m JOIN pairs x ON x.node = m.type_id WHERE x.root = p.type_id AND m.tenant = p.tenant) AS subtree_mean_sg
FROM per p
