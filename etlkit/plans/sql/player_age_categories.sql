-- Cleaned players with their age category.
SELECT *, CASE WHEN age < 20 THEN '0-19' WHEN age < 30 THEN '20-29' WHEN age < 36 THEN '30-35'
               WHEN age >= 36 THEN '36+' END AS age_group
FROM ({shared_cleaned_players}) p
