-- Cleaned players per age category (NULL age forms its own group).
SELECT CASE WHEN age < 20 THEN '0-19' WHEN age < 30 THEN '20-29' WHEN age < 36 THEN '30-35'
            WHEN age IS NOT NULL THEN '36+' END AS age_group,
       CAST(count(*) AS BIGINT) AS total_players
FROM ({shared_cleaned_players}) p GROUP BY 1
