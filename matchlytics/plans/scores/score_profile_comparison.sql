SELECT match_id, player_id, contribution, performance,
       contribution_as_written, contribution_as_written AS performance_as_written,
       CASE sign(round(performance, 8) - round(contribution_as_written, 8))
            WHEN 1 THEN 'higher' WHEN -1 THEN 'lower' WHEN 0 THEN 'same' ELSE 'dropped' END AS verdict
FROM {match_scores}
