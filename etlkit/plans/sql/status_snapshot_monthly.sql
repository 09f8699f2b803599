-- Tickets per status at the start of every month.
WITH tl AS ({shared_ticket_timeline}),
b AS (SELECT min(status_time) AS lo, max(status_time) AS hi FROM tl),
m AS (SELECT unnest(generate_series(date_trunc('month', lo) + INTERVAL 1 MONTH,
                                    date_trunc('month', hi) + INTERVAL 1 MONTH,
                                    INTERVAL 1 MONTH)) AS snapshot_at FROM b),
x AS (SELECT m.snapshot_at, tl.ticket_id, max(tl.rn) AS rn
      FROM m JOIN tl ON tl.status_time <= m.snapshot_at GROUP BY 1, 2)
SELECT CAST(x.snapshot_at AS TIMESTAMP) AS snapshot_at, tl.status, CAST(count(*) AS BIGINT) AS tickets
FROM x JOIN tl ON tl.ticket_id = x.ticket_id AND tl.rn = x.rn
GROUP BY 1, 2
