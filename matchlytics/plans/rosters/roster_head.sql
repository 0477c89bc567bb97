WITH weights AS {playing_time_weights}
SELECT a.match_id, a.player_id AS first_player_id, a.team_id AS first_team_id, a.weight_as_written AS first_contri,
       b.player_id AS second_player_id, b.team_id AS second_team_id, b.weight_as_written AS second_contri
FROM weights a LEFT JOIN weights b ON b.match_id = a.match_id AND b.roster_pos = 1
WHERE a.roster_pos = 0
