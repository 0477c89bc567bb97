SELECT match_id, player_id, competition_id, kickoff, team_id, contribution, weight,
       coalesce(weight * contribution, contribution) AS normalized_contribution, performance
FROM {player_performance}
LEFT JOIN {playing_time_weights} USING (match_id, player_id)
LEFT JOIN {first_records} USING (match_id)
QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY roster_pos) = 1
