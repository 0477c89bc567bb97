SELECT match_id, player_id, accurate_normal_passes, accurate_key_passes, normal_passes, key_passes,
       duels_neutral, duels_won, duels, shots_on_target, shots_off_target, shot_goals, shots,
       inaccurate_free_kicks, accurate_free_kicks, penalty_goals, fouls, own_goals
FROM {match_scores}
