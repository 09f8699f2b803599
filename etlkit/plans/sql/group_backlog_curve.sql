-- Open tickets per support group after each second in which their number changes.
WITH states AS (
  SELECT restime, next_time, group_name FROM ({shared_ticket_timeline}) t
  WHERE (next_time IS NULL OR next_time > restime) AND status NOT IN ('Решен', 'Закрыт')),
steps AS (
  SELECT group_name, restime AS second, 1 AS step FROM states
  UNION ALL SELECT group_name, next_time, -1 FROM states WHERE next_time IS NOT NULL),
moves AS (SELECT group_name, second, sum(step) AS step FROM steps GROUP BY ALL HAVING sum(step) <> 0)
SELECT group_name, make_timestamp(second * 1000000) AS changed_at,
       CAST(sum(step) OVER (PARTITION BY group_name ORDER BY second) AS BIGINT) AS open_tickets
FROM moves
