-- Tickets whose status left 'resolved' or 'closed' again, with the number of times.
SELECT ticket_id, CAST(count(*) AS BIGINT) AS reopens
FROM ({shared_ticket_timeline}) tl
WHERE prev_status IN ('Решен', 'Закрыт') AND status NOT IN ('Решен', 'Закрыт')
GROUP BY ticket_id
