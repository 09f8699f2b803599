-- Readings with their class: warm from 15 whole degrees on.
SELECT response_id, service, city, date_time, temperature,
       CASE WHEN trunc(temperature) >= 15 THEN 'warm' WHEN temperature IS NOT NULL THEN 'cold' END AS temp_class
FROM ({shared_weather_readings}) r
