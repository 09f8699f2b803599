-- Every timeline row of every ticket with its ordering keys, carried state and neighbours.
WITH src AS (
  SELECT objectid, restime, lower(fieldname) AS f, fieldvalue AS v
  FROM ticket_changes WHERE lower(fieldname) IN ('status', 'gname2')),
inst AS (SELECT DISTINCT objectid, restime FROM src),
s AS (SELECT DISTINCT objectid, restime, v FROM src WHERE f = 'status'),
g AS (SELECT DISTINCT objectid, restime, v FROM src WHERE f = 'gname2'),
gf AS (SELECT DISTINCT objectid, restime, 1 AS assigned FROM g),
piv AS (
  SELECT i.objectid AS ticket_id, i.restime, s.v AS raw_status, g.v AS raw_group_name, gf.assigned
  FROM inst i
  LEFT JOIN s ON s.objectid = i.objectid AND s.restime = i.restime
  LEFT JOIN g ON g.objectid = i.objectid AND g.restime = i.restime
  LEFT JOIN gf ON gf.objectid = i.objectid AND gf.restime = i.restime),
carried AS (
  SELECT *, make_timestamp(restime * 1000000) AS status_time,
         lead(restime) OVER w AS next_time,
         (lead(restime) OVER w - restime) / 3600.0 AS duration_h,
         coalesce(last_value(raw_status IGNORE NULLS) OVER wr, '') AS status,
         coalesce(last_value(raw_group_name IGNORE NULLS) OVER wr, '') AS group_name,
         row_number() OVER w AS rn
  FROM piv
  WINDOW w AS (PARTITION BY ticket_id
               ORDER BY restime, raw_status NULLS FIRST, raw_group_name NULLS FIRST),
         wr AS (PARTITION BY ticket_id
                ORDER BY restime, raw_status NULLS FIRST, raw_group_name NULLS FIRST
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, lag(status) OVER (PARTITION BY ticket_id ORDER BY rn) AS prev_status,
          lag(group_name) OVER (PARTITION BY ticket_id ORDER BY rn) AS prev_group_name
FROM carried
