-- Raw rows without potential that have no NULL left.
SELECT * EXCLUDE (potential) FROM players_raw
WHERE COLUMNS(* EXCLUDE (potential)) IS NOT NULL
