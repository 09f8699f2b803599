-- Notification text per city and poll run with each provider's reading.
SELECT city, run_id,
       'Weather in ' || city || string_agg(
         chr(10) || service || ': ' ||
         coalesce(rtrim(rtrim(printf('%.2f', temperature), '0'), '.'), 'n/a') ||
         ' degrees at ' || strftime(date_time, '%Y-%m-%d %H:%M:%S'),
         '' ORDER BY CASE service WHEN 'Yandex' THEN 1 WHEN 'OpenWeather' THEN 2 ELSE 3 END,
                     service, fetched_at, response_id) AS message
FROM ({shared_weather_readings}) r GROUP BY city, run_id
