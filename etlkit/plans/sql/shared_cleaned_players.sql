-- Cleaned players: no potential, complete rows, lenient casts, lower-cased text, distinct.
WITH c AS (SELECT * EXCLUDE (potential) FROM players_raw
           WHERE COLUMNS(* EXCLUDE (potential)) IS NOT NULL),
t AS (SELECT
  CASE WHEN regexp_full_match(trim(id), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(id) AS DOUBLE)) AS INTEGER) END AS id,
  lower(name) AS name,
  CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(age) AS DOUBLE)) AS INTEGER) END AS age,
  lower(nationality) AS nationality,
  CASE WHEN regexp_full_match(trim(overall), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(overall) AS DOUBLE)) AS INTEGER) END AS overall,
  lower(club) AS club,
  CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(value) AS DOUBLE)) AS INTEGER) END AS value,
  CASE WHEN regexp_full_match(trim(wage), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(wage) AS DOUBLE)) AS INTEGER) END AS wage,
  lower(preferred_foot) AS preferred_foot,
  CASE WHEN regexp_full_match(trim(international_reputation), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(international_reputation) AS DOUBLE)) AS INTEGER) END
       AS international_reputation,
  CASE WHEN regexp_full_match(trim(skill_moves), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(skill_moves) AS DOUBLE)) AS INTEGER) END AS skill_moves,
  lower(position) AS position,
  CASE WHEN regexp_full_match(trim(joined), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(joined) AS DOUBLE)) AS INTEGER) END AS joined,
  CASE WHEN regexp_full_match(trim(height), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trim(height) AS FLOAT) END AS height,
  CASE WHEN regexp_full_match(trim(weight), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(trim(weight) AS DOUBLE)) AS INTEGER) END AS weight,
  CASE WHEN regexp_full_match(trim(release_clause), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
       THEN TRY_CAST(trim(release_clause) AS FLOAT) END AS release_clause
  FROM c)
SELECT DISTINCT * FROM t
