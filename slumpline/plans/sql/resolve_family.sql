-- Family of each material type: nearest ancestor-or-self with id 1-5, walking parent links; null on a dead end or a cycle.
WITH RECURSIVE walk(start_id, cur, depth, seen) AS (
    SELECT type_id, type_id, 0, [type_id] FROM material_types
    UNION ALL
    SELECT w.start_id, t.parent_id, w.depth + 1, list_append(w.seen, t.parent_id)
    FROM walk w
    JOIN material_types t ON t.type_id = w.cur
    WHERE NOT (w.cur BETWEEN 1 AND 5)
      AND t.parent_id IS NOT NULL
      AND t.parent_id IN (SELECT type_id FROM material_types)
      AND NOT list_contains(w.seen, t.parent_id)
),
hits AS (
    SELECT start_id, cur AS family_id, depth,
           row_number() OVER (PARTITION BY start_id ORDER BY depth) AS rn
    FROM walk WHERE cur BETWEEN 1 AND 5
)
SELECT m.type_id, h.family_id, CAST(h.depth AS INTEGER) AS depth
FROM material_types m LEFT JOIN hits h ON h.start_id = m.type_id AND h.rn = 1
