-- One reading per distinct response id, in Celsius, with its run and times.
SELECT response_id, any_value(run_id) AS run_id, any_value(service) AS service,
       any_value(city) AS city, any_value(fetched_at) AS fetched_at,
       any_value(date_trunc('second', fetched_at)) AS date_time,
       any_value(CASE service
         WHEN 'Yandex' THEN TRY_CAST(CASE WHEN json_type(TRY_CAST(body AS JSON), '$.fact.temp')
                                           IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                      THEN json_extract(TRY_CAST(body AS JSON), '$.fact.temp') END
                                 AS DOUBLE)
         WHEN 'OpenWeather' THEN round(TRY_CAST(CASE WHEN json_type(TRY_CAST(body AS JSON),
                                                      '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                      THEN json_extract(TRY_CAST(body AS JSON), '$.main.temp') END
                                 AS DOUBLE) - 273.15, 2) END) AS temperature
FROM weather_responses GROUP BY response_id
