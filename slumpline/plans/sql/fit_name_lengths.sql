-- Trade names cut to 70 and source names to 50 characters, clashing names numbered, repeated item codes nulled.
WITH cut AS (
    SELECT seq, tenant, lower(trim(plant_name, ' ' || chr(160))) AS pk, substr(trade_name, 1, 70) AS name, substr(manufacturer_source_name, 1, 50) AS src,
           item_code, nullif(lower(trim(item_code, ' ' || chr(160))), '') AS ck
    FROM staged_materials
),
pref AS (
    SELECT *, nullif(lower(trim(substr(name, 1, 67), ' ' || chr(160))), '') AS nk FROM cut
),
ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY tenant, pk, nk) AS n,
           row_number() OVER (PARTITION BY tenant, pk, nk ORDER BY seq) AS r,
           row_number() OVER (PARTITION BY tenant, pk, ck ORDER BY seq) AS rc
    FROM pref
)
SELECT seq,
       CASE WHEN nk IS NOT NULL AND n > 1 THEN substr(name, 1, 67) || '_' || CASE WHEN r < 100 THEN lpad(CAST(r AS VARCHAR), 2, '0') ELSE CAST(r AS VARCHAR) END
            ELSE name END AS trade_name,
       src AS manufacturer_source_name,
       CASE WHEN ck IS NOT NULL AND rc > 1 THEN NULL ELSE item_code END AS item_code
FROM ranked
