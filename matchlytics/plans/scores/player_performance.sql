SELECT match_id, player_id, pass_accuracy, duel_effectiveness, shot_effectiveness, free_kick_effectiveness,
       contribution, fouls, own_goals, performance
FROM {match_scores}
