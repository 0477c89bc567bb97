SELECT batch_start, player_id, pass_accuracy, duel_effectiveness_as_written AS duel_effectiveness, shot_effectiveness,
       contribution_as_written AS contribution
FROM {window_scores}
WHERE contribution_as_written IS NOT NULL
