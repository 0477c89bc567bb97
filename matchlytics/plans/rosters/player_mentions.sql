-- Every mention of a player in a match's record, with its place in the record and the weight it implies.
WITH sheets AS {team_sheets}
SELECT match_id, team_id, unnest(bench).player_id AS player_id, 0e0 AS weight,
       [team_pos, 1, generate_subscripts(bench, 1)] AS place
FROM sheets
UNION ALL
SELECT match_id, team_id, unnest(lineup).player_id, 1.05e0, [team_pos, 2, generate_subscripts(lineup, 1)]
FROM sheets
UNION ALL
SELECT match_id, team_id, unnest(substitutions).player_in, (90 - unnest(substitutions).minute) / 90,
       [team_pos, 3, 2 * generate_subscripts(substitutions, 1)]
FROM sheets
UNION ALL
SELECT match_id, team_id, unnest(substitutions).player_out, unnest(substitutions).minute / 90,
       [team_pos, 3, 2 * generate_subscripts(substitutions, 1) + 1]
FROM sheets
