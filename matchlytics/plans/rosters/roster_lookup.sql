SELECT match_id, player_id, arg_max(weight, place) AS weight, arg_max(team_id, place) AS team_id
FROM {player_mentions}
WHERE player_id IS NOT NULL AND weight IS NOT NULL
GROUP BY match_id, player_id
