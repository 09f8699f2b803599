-- Status and group changes pivoted to one row per instant and value combination.
WITH src AS (
  SELECT objectid, restime, lower(fieldname) AS f, fieldvalue AS v
  FROM ticket_changes WHERE lower(fieldname) IN ('status', 'gname2')),
inst AS (SELECT DISTINCT objectid, restime FROM src),
s AS (SELECT DISTINCT objectid, restime, v FROM src WHERE f = 'status'),
g AS (SELECT DISTINCT objectid, restime, v FROM src WHERE f = 'gname2'),
gf AS (SELECT DISTINCT objectid, restime, 1 AS assigned FROM g)
SELECT i.objectid AS ticket_id, i.restime, s.v AS status, g.v AS group_name, gf.assigned
FROM inst i
LEFT JOIN s ON s.objectid = i.objectid AND s.restime = i.restime
LEFT JOIN g ON g.objectid = i.objectid AND g.restime = i.restime
LEFT JOIN gf ON gf.objectid = i.objectid AND gf.restime = i.restime
