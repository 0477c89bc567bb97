SELECT match_id, player_id, pass_accuracy, duel_effectiveness_as_written AS duel_effectiveness, shot_effectiveness,
       contribution_as_written AS contribution, contribution_as_written AS performance
FROM {match_scores}
WHERE contribution_as_written IS NOT NULL
