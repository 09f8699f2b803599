-- Open tickets by urgency, then by the time of their last change.
WITH p AS (SELECT objectid, restime, coalesce(list_position(['critical', 'high', 'medium', 'low'], fieldvalue), 0) AS place
           FROM ticket_changes WHERE lower(fieldname) = 'priority'),
l AS (SELECT objectid, min(CASE place WHEN 0 THEN 5 ELSE place END) AS place
      FROM (SELECT *, max(restime) OVER (PARTITION BY objectid) AS latest FROM p) x
      WHERE restime = latest GROUP BY objectid),
o AS (SELECT t.*, coalesce(l.place, 5) AS place FROM ({ticket_current_state}) t
      LEFT JOIN l ON l.objectid = t.ticket_id WHERE t.status NOT IN ('Решен', 'Закрыт'))
SELECT row_number() OVER (ORDER BY place, status_time, ticket_id) AS position, ticket_id,
       ['critical', 'high', 'medium', 'low'][place] AS priority, status_time, status, group_name FROM o
