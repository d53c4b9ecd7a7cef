-- Report type of each material type: nearest ancestor-or-self that is a root, an anchor or a child of an anchor.
WITH RECURSIVE anchors(id) AS (
    VALUES (1), (2), (3), (4), (5), (141), (142), (143), (149), (150), (181), (272), (274), (280)
),
nodes AS (
    SELECT t.type_id,
           CASE WHEN t.parent_id IN (SELECT type_id FROM material_types) THEN t.parent_id END AS parent,
           (t.parent_id IS NULL OR t.parent_id NOT IN (SELECT type_id FROM material_types)
            OR t.type_id IN (SELECT id FROM anchors) OR t.parent_id IN (SELECT id FROM anchors)) AS stop
    FROM material_types t
),
walk(start_id, cur, depth, seen) AS (
    SELECT type_id, type_id, 0, [type_id] FROM nodes
    UNION ALL
    SELECT w.start_id, n.parent, w.depth + 1, list_append(w.seen, n.parent)
    FROM walk w JOIN nodes n ON n.type_id = w.cur
    WHERE NOT n.stop AND NOT list_contains(w.seen, n.parent)
),
hits AS (
    SELECT w.start_id, w.cur, row_number() OVER (PARTITION BY w.start_id ORDER BY w.depth) AS rn
    FROM walk w JOIN nodes n ON n.type_id = w.cur
    WHERE n.stop
)
SELECT m.type_id, h.cur AS report_type_id
FROM material_types m LEFT JOIN hits h ON h.start_id = m.type_id AND h.rn = 1
