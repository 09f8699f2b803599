-- Moves between support groups on consecutive timeline rows, per (from, to) pair.
SELECT prev_group_name AS from_group, group_name AS to_group, CAST(count(*) AS BIGINT) AS handoffs,
       CAST(count(DISTINCT ticket_id) AS BIGINT) AS tickets
FROM ({shared_ticket_timeline}) tl
WHERE prev_group_name IS NOT NULL AND prev_group_name <> '' AND prev_group_name <> group_name
GROUP BY 1, 2
