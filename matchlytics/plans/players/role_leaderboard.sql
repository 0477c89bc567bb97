SELECT competition_id, player_role,
       (row_number() OVER (PARTITION BY competition_id, player_role
                           ORDER BY round(sum(performance), 8) DESC, player_id))::INTEGER AS place,
       player_id, player_name, count(*) AS matches_played, sum(performance) AS total_performance
FROM {player_performance} JOIN {first_records} USING (match_id) JOIN (SELECT DISTINCT * FROM players) USING (player_id)
WHERE player_id != 0 AND competition_id IS NOT NULL AND player_role IS NOT NULL
GROUP BY competition_id, player_role, player_id, player_name
QUALIFY place <= 10
