-- Latest valid reading per (city, service): later time wins, then the larger response id.
SELECT city, service, arg_max(date_time, (date_time, response_id)) AS date_time,
       arg_max(temperature, (date_time, response_id)) AS temperature,
       arg_max(response_id, (date_time, response_id)) AS response_id
FROM ({shared_weather_readings}) r WHERE temperature IS NOT NULL GROUP BY 1, 2
