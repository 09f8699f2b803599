-- Per provider and UTC day: responses and the share without a temperature.
SELECT service, CAST(fetched_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE temperature IS NULL) AS BIGINT) AS failed,
       count(*) FILTER (WHERE temperature IS NULL) / count(*) AS fail_share
FROM ({shared_weather_readings}) r GROUP BY 1, 2
