-- Staged plants the catalog lacks, each with a yard when the tenant uses yards, numbered with P- codes (yards first).
WITH cand AS (
    SELECT tenant, lower(trim(plant_name, ' ' || chr(160))) AS nk, arg_min_null(trim(plant_name, ' ' || chr(160)), seq) AS name, min(seq) AS first_seq
    FROM staged_materials
    WHERE trim(plant_name, ' ' || chr(160)) <> '' AND lower(trim(plant_name, ' ' || chr(160))) <> 'all'
    GROUP BY ALL
),
fresh AS (
    SELECT c.* FROM cand c
    WHERE NOT EXISTS (SELECT 1 FROM catalog_plants p WHERE p.tenant = c.tenant AND lower(trim(p.name, ' ' || chr(160))) = c.nk)
),
settings AS (SELECT tenant, coalesce(use_yards, false) AS use_yards FROM tenant_settings),
district AS (SELECT tenant, min(district_id) AS district_id FROM catalog_plants GROUP BY tenant),
top AS (
    SELECT tenant, max(CAST(substr(code, 3) AS BIGINT)) AS top FROM catalog_plants
    WHERE regexp_full_match(code, 'P-[0-9]{7}') GROUP BY tenant
),
sites AS (
    SELECT f.tenant, f.name || ' Yard' AS name, 'yard' AS kind, 0 AS grp, f.first_seq, NULL AS yard_name
    FROM fresh f JOIN settings s ON s.tenant = f.tenant WHERE s.use_yards
    UNION ALL
    SELECT f.tenant, f.name, 'plant', 1, f.first_seq, CASE WHEN coalesce(s.use_yards, false) THEN f.name || ' Yard' END
    FROM fresh f LEFT JOIN settings s ON s.tenant = f.tenant
)
SELECT s.tenant, s.name, s.kind,
       'P-' || lpad(CAST(coalesce(t.top, 0) + row_number() OVER (PARTITION BY s.tenant ORDER BY s.grp, s.first_seq) AS VARCHAR), 7, '0') AS code,
       d.district_id, s.yard_name
FROM sites s LEFT JOIN top t ON t.tenant = s.tenant LEFT JOIN district d ON d.tenant = s.tenant
