-- Both providers' responses as (service, time to the second, city, Celsius).
SELECT response_id, service, date_time, city, temperature FROM ({shared_weather_readings}) r
