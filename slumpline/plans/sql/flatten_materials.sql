-- Catalog materials in the staging layout, for side-by-side comparison with staged rows.
SELECT m.material_id, m.tenant, p.name AS plant_name, m.item_code, m.trade_name, f.name AS family, t.name AS material_type,
       m.sg, m.cost, CASE WHEN m.moisture > 0 THEN 'Yes' ELSE 'No' END AS is_liquid,
       CASE WHEN m.moisture > 1e-8 THEN m.moisture * 100 ELSE 0.0 END AS moisture_pct,
       m.manufacturer, m.panel_code, m.inactive
FROM catalog_materials m
LEFT JOIN catalog_plants p ON p.plant_id = m.plant_id
LEFT JOIN material_types f ON f.type_id = m.family_id
LEFT JOIN material_types t ON t.type_id = m.type_id
