SELECT batch_start, player_id, pass_accuracy, duel_effectiveness, shot_effectiveness, free_kick_effectiveness,
       fouls, own_goals, contribution, performance
FROM {window_scores}
