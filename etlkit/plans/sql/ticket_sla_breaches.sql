-- Stays longer than their status allows, by the month and group in which the limit ran out.
WITH runs AS (
  SELECT *, count(*) FILTER (prev_status IS DISTINCT FROM status)
              OVER (PARTITION BY ticket_id ORDER BY rn) AS stay
  FROM ({shared_ticket_timeline}) t),
stays AS (
  SELECT ticket_id, stay, any_value(status) AS status, min(restime) AS begins,
         coalesce(arg_max(next_time, rn) FILTER (next_time IS NOT NULL), min(restime)) AS ends
  FROM runs GROUP BY ticket_id, stay),
late AS (
  SELECT s.*, begins + limit_minutes * 60 AS over_at FROM stays s JOIN status_limits l USING (status)
  WHERE limit_minutes >= 0 AND ends - begins > limit_minutes * 60),
named AS (
  SELECT ticket_id, over_at, arg_max(group_name, rn) AS group_name
  FROM late JOIN runs USING (ticket_id, stay) WHERE restime <= over_at GROUP BY ticket_id, stay, over_at)
SELECT group_name, CAST(date_trunc('month', make_timestamp(over_at * 1000000)) AS DATE) AS month,
       count(*) AS breaches, count(DISTINCT ticket_id) AS tickets
FROM named GROUP BY 1, 2
