-- Missing values per column: NULL, empty or a spelling of NaN.
SELECT
  CAST(count(*) FILTER (coalesce(id, '') = '' OR lower(trim(id)) = 'nan') AS BIGINT) AS id,
  CAST(count(*) FILTER (coalesce(name, '') = '' OR lower(trim(name)) = 'nan') AS BIGINT) AS name,
  CAST(count(*) FILTER (coalesce(age, '') = '' OR lower(trim(age)) = 'nan') AS BIGINT) AS age,
  CAST(count(*) FILTER (coalesce(nationality, '') = '' OR lower(trim(nationality)) = 'nan') AS BIGINT) AS nationality,
  CAST(count(*) FILTER (coalesce(overall, '') = '' OR lower(trim(overall)) = 'nan') AS BIGINT) AS overall,
  CAST(count(*) FILTER (coalesce(potential, '') = '' OR lower(trim(potential)) = 'nan') AS BIGINT) AS potential,
  CAST(count(*) FILTER (coalesce(club, '') = '' OR lower(trim(club)) = 'nan') AS BIGINT) AS club,
  CAST(count(*) FILTER (coalesce(value, '') = '' OR lower(trim(value)) = 'nan') AS BIGINT) AS value,
  CAST(count(*) FILTER (coalesce(wage, '') = '' OR lower(trim(wage)) = 'nan') AS BIGINT) AS wage,
  CAST(count(*) FILTER (coalesce(preferred_foot, '') = '' OR lower(trim(preferred_foot)) = 'nan') AS BIGINT) AS preferred_foot,
  CAST(count(*) FILTER (coalesce(international_reputation, '') = '' OR lower(trim(international_reputation)) = 'nan') AS BIGINT) AS international_reputation,
  CAST(count(*) FILTER (coalesce(skill_moves, '') = '' OR lower(trim(skill_moves)) = 'nan') AS BIGINT) AS skill_moves,
  CAST(count(*) FILTER (coalesce(position, '') = '' OR lower(trim(position)) = 'nan') AS BIGINT) AS position,
  CAST(count(*) FILTER (coalesce(joined, '') = '' OR lower(trim(joined)) = 'nan') AS BIGINT) AS joined,
  CAST(count(*) FILTER (coalesce(height, '') = '' OR lower(trim(height)) = 'nan') AS BIGINT) AS height,
  CAST(count(*) FILTER (coalesce(weight, '') = '' OR lower(trim(weight)) = 'nan') AS BIGINT) AS weight,
  CAST(count(*) FILTER (coalesce(release_clause, '') = '' OR lower(trim(release_clause)) = 'nan') AS BIGINT) AS release_clause
FROM players_raw
