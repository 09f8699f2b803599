-- Raw values that are no plain decimal or, in integer columns, leave the int range.
WITH long AS (UNPIVOT players_raw ON id, age, overall, potential, value, wage, international_reputation,
              skill_moves, joined, weight, height, release_clause INTO NAME col_name VALUE raw_value)
SELECT col_name, raw_value AS value, CAST(count(*) AS BIGINT) AS players FROM long
WHERE NOT regexp_full_match(trim(raw_value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
   OR (col_name NOT IN ('height', 'release_clause')
       AND TRY_CAST(trunc(TRY_CAST(trim(raw_value) AS DOUBLE)) AS INTEGER) IS NULL)
GROUP BY 1, 2
