-- Sacks of cement per catalog mix without one: cementitious kilograms over a 94-pound sack.
SELECT m.mix_id,
       coalesce((SELECT sum(r.quantity_kg) FROM catalog_recipes r JOIN catalog_materials c ON c.material_id = r.material_id
                 WHERE r.entity_id = m.mix_id AND r.entity_type = 'mix' AND c.family_id IN (2, 4)), 0.0)
       / (94 * 0.45359240000781) AS sack_content
FROM catalog_mixes m
WHERE m.kind = 'mix' AND m.sack_content IS NULL
