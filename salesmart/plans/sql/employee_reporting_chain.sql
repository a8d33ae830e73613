WITH RECURSIVE
nodes AS (
  SELECT EmployeeId AS id,
         CASE WHEN COUNT(*) > 1 THEN NULL ELSE MAX(ReportsTo) END AS parent,
         COUNT(*) > 1 AS ambiguous
  FROM (SELECT DISTINCT EmployeeId, ReportsTo FROM employee WHERE EmployeeId IS NOT NULL)
  GROUP BY EmployeeId
),
walk(start, cur, steps, path) AS (
  SELECT id, id, 0, [id] FROM nodes
  UNION ALL
  SELECT w.start, n.parent, w.steps + 1, list_append(w.path, n.parent)
  FROM walk w JOIN nodes n ON n.id = w.cur
  WHERE NOT n.ambiguous AND n.parent IS NOT NULL AND NOT list_contains(w.path, n.parent)
),
last AS (SELECT start, arg_max(cur, steps) AS cur, MAX(steps) AS steps FROM walk GROUP BY start),
ended AS (
  SELECT l.start, l.cur, l.steps,
         COALESCE(e.id IS NOT NULL AND NOT e.ambiguous AND e.parent IS NULL, FALSE) AS ok
  FROM last l LEFT JOIN nodes e ON e.id = l.cur
)
SELECT n.id AS EmployeeId, n.parent AS ManagerId,
       CAST(CASE WHEN x.ok THEN x.steps END AS INTEGER) AS Depth,
       CASE WHEN x.ok THEN x.cur END AS TopManagerId,
       NOT x.ok AS Broken
FROM nodes n JOIN ended x ON x.start = n.id
