-- Per ticket: its last timeline row and the number of timeline rows.
SELECT ticket_id, status_time, status, group_name,
       CAST(count(*) OVER (PARTITION BY ticket_id) AS BIGINT) AS changes
FROM ({shared_ticket_timeline}) tl
QUALIFY next_time IS NULL
