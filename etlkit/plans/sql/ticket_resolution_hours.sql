-- Hours from a ticket's first change to its first resolved or closed status.
SELECT ticket_id, min(status_time) AS opened_at,
       min(status_time) FILTER (WHERE status IN ('Решен', 'Закрыт')) AS resolved_at,
       (min(restime) FILTER (WHERE status IN ('Решен', 'Закрыт')) - min(restime)) / 3600.0 AS hours
FROM ({shared_ticket_timeline}) tl GROUP BY ticket_id
HAVING count(*) FILTER (WHERE status IN ('Решен', 'Закрыт')) > 0
