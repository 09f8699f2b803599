-- Runs of neighbouring failed responses of each provider.
WITH runs AS (
  SELECT *, count(*) FILTER (temperature IS NOT NULL) OVER w AS run, lead(fetched_at) OVER w AS next_at
  FROM ({shared_weather_readings}) r WINDOW w AS (PARTITION BY service ORDER BY fetched_at, response_id))
SELECT service, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
       min(fetched_at) AS started_at, last(next_at ORDER BY fetched_at, response_id) AS recovered_at,
       count(*) AS failed
FROM runs WHERE temperature IS NULL GROUP BY service, run
