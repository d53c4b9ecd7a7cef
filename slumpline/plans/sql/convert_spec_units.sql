-- Spec values of SI tenants in US units: slumps in inches (4 decimals), strength in psi (2 decimals).
SELECT l.seq,
       round(CASE WHEN l.strength > 0 THEN l.strength END * 145.037743897283, 2) AS strength,
       round(CASE WHEN l.slump > 0 THEN l.slump END / 25.4, 4) AS slump,
       round(CASE WHEN l.min_slump > 0 THEN l.min_slump END / 25.4, 4) AS min_slump,
       round(CASE WHEN l.max_slump > 0 THEN l.max_slump END / 25.4, 4) AS max_slump
FROM mix_lines l JOIN tenant_settings t ON t.tenant = l.tenant
WHERE upper(t.unit_system) = 'SI'
