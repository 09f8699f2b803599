-- Hours each ticket spent in each (status, group), with the number of spells.
SELECT ticket_id, status, group_name, coalesce(sum(duration_h), 0.0) AS hours,
       CAST(count(*) AS BIGINT) AS changes
FROM ({shared_ticket_timeline}) tl GROUP BY ticket_id, status, group_name
