SELECT match_id, player_id, team_id, weight, contribution
FROM {player_performance} JOIN {playing_time_weights} USING (match_id, player_id)
QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY roster_pos) = 1
