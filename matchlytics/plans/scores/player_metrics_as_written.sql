SELECT match_id, player_id, pass_accuracy, duel_effectiveness_as_written AS duel_effectiveness,
       shot_effectiveness, free_kick_effectiveness
FROM {match_scores}
WHERE passes > 0 AND duels > 0 AND shots_on_target > 0 AND accurate_free_kicks > 0
