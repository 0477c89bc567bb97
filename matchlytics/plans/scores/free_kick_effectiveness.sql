SELECT match_id, player_id, accurate_free_kicks, inaccurate_free_kicks, penalty_goals, free_kick_effectiveness
FROM {match_scores}
WHERE accurate_free_kicks + inaccurate_free_kicks > 0
