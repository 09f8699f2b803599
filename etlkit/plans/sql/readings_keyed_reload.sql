-- Reading keys with a NULL part or held by two or more readings.
SELECT date_time, service, city, CAST(count(*) AS BIGINT) AS readings
FROM ({shared_weather_readings}) r GROUP BY 1, 2, 3
HAVING count(*) > 1 OR date_time IS NULL OR service IS NULL OR city IS NULL
