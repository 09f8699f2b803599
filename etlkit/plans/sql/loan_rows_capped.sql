-- The first 1,000 rows of every sheet in sheet order.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id, scenario ORDER BY row_no) AS rn
  FROM loan_schedules) WHERE rn <= 1000
