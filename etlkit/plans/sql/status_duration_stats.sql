-- Per status: number of spells and mean, longest and total hours.
SELECT status, CAST(count(*) AS BIGINT) AS spells, avg(duration_h) AS avg_hours,
       max(duration_h) AS max_hours, sum(duration_h) AS total_hours
FROM ({shared_ticket_timeline}) tl WHERE duration_h IS NOT NULL GROUP BY status
