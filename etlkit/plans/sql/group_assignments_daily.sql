-- Per support group and UTC day: assignments and distinct tickets assigned.
SELECT group_name, CAST(status_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS assignments,
       CAST(count(DISTINCT ticket_id) AS BIGINT) AS tickets
FROM ({shared_ticket_timeline}) tl WHERE assigned = 1 GROUP BY group_name, CAST(status_time AS DATE)
