WITH sheets AS {delivered_sheets},
listed AS (SELECT record_no, team_id, unnest(list_concat(bench, lineup)).player_id AS player_id FROM sheets),
swaps AS (SELECT record_no, team_id, unnest(substitutions, recursive := true) FROM sheets),
problems AS (
    SELECT record_no, team_id, 'lineup_size' AS problem FROM sheets
    WHERE coalesce(list_unique([p.player_id FOR p IN lineup]), 0) != 11
    UNION
    SELECT record_no, team_id, 'null_player' FROM listed WHERE player_id IS NULL
    UNION
    SELECT record_no, team_id, 'listed_twice' FROM listed QUALIFY count(player_id) OVER (PARTITION BY record_no, player_id) > 1
    UNION
    SELECT record_no, team_id, 'unlisted_substitute'
    FROM (SELECT record_no, team_id, unnest([player_in, player_out]) AS player_id FROM swaps)
    ANTI JOIN listed USING (record_no, team_id, player_id)
    UNION
    SELECT record_no, team_id, 'bad_minute' FROM swaps WHERE minute IS NULL OR minute < 0
    UNION
    SELECT record_no, team_id, 'past_90' FROM swaps WHERE minute > 90
    UNION
    SELECT seq, '', 'no_teams' FROM match_records WHERE coalesce(cardinality(teams_data), 0) = 0
)
SELECT seq, team_id, problem, match_id FROM problems JOIN match_records ON seq = record_no
