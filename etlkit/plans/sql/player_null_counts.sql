-- NULLs per column of the raw player table, one row per column.
UNPIVOT (SELECT
  CAST(count(*) - count(id) AS BIGINT) AS id, CAST(count(*) - count(name) AS BIGINT) AS name,
  CAST(count(*) - count(age) AS BIGINT) AS age,
  CAST(count(*) - count(nationality) AS BIGINT) AS nationality,
  CAST(count(*) - count(overall) AS BIGINT) AS overall,
  CAST(count(*) - count(potential) AS BIGINT) AS potential,
  CAST(count(*) - count(club) AS BIGINT) AS club, CAST(count(*) - count(value) AS BIGINT) AS value,
  CAST(count(*) - count(wage) AS BIGINT) AS wage,
  CAST(count(*) - count(preferred_foot) AS BIGINT) AS preferred_foot,
  CAST(count(*) - count(international_reputation) AS BIGINT) AS international_reputation,
  CAST(count(*) - count(skill_moves) AS BIGINT) AS skill_moves,
  CAST(count(*) - count(position) AS BIGINT) AS position,
  CAST(count(*) - count(joined) AS BIGINT) AS joined,
  CAST(count(*) - count(height) AS BIGINT) AS height,
  CAST(count(*) - count(weight) AS BIGINT) AS weight,
  CAST(count(*) - count(release_clause) AS BIGINT) AS release_clause
  FROM players_raw) ON COLUMNS(*) INTO NAME col_name VALUE null_count
