SELECT player_id, metric, player_role, ratio, count(*) OVER (PARTITION BY player_role, metric) AS peers,
       percent_rank() OVER (PARTITION BY player_role, metric ORDER BY ratio) AS percentile
FROM {player_season_profile}
UNPIVOT (ratio FOR metric IN (pass_accuracy, duel_effectiveness, shot_effectiveness, free_kick_effectiveness))
WHERE player_role IS NOT NULL
