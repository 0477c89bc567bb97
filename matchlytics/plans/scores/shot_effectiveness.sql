SELECT match_id, player_id, shots, shots_on_target, shots_off_target, shot_goals,
       shots_on_target - shot_goals AS on_target_non_goals, shot_effectiveness
FROM {match_scores}
WHERE shots > 0
