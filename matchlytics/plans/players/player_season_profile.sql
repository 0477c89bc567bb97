SELECT player_id, player_name, player_role, matches_played, goals, fouls, own_goals,
       pass_accuracy, duel_effectiveness, shot_effectiveness, free_kick_effectiveness, mean_performance
FROM {season_scores}
JOIN (SELECT player_id, count(*) AS matches_played, avg(performance) AS mean_performance
      FROM {player_performance} GROUP BY player_id) USING (player_id)
LEFT JOIN (SELECT DISTINCT * FROM players) USING (player_id)
WHERE player_id != 0
