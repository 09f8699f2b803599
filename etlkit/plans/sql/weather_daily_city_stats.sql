-- Per city and UTC day: readings and min, max and mean temperature.
SELECT city, CAST(date_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM ({shared_weather_readings}) r WHERE temperature IS NOT NULL GROUP BY 1, 2
