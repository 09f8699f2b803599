-- Seconds until responses landed, per provider and day of the request.
SELECT service, CAST(fetched_at AS DATE) AS day, count(*) AS responses,
       quantile_disc(lag, 0.5) / 1e6 AS p50_s, quantile_disc(lag, 0.9) / 1e6 AS p90_s,
       quantile_disc(lag, 0.99) / 1e6 AS p99_s, max(lag) / 1e6 AS max_s,
       CAST(count(*) FILTER (lag > 3600000000) AS BIGINT) AS late
FROM (SELECT service, fetched_at, min(epoch_us(landed_at) - epoch_us(fetched_at)) AS lag
      FROM weather_responses GROUP BY response_id, service, fetched_at) r
GROUP BY 1, 2
