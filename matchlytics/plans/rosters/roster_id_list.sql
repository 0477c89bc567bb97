SELECT match_id, coalesce(string_agg(player_id, ',' ORDER BY place), '') AS player_ids,
       count(player_id)::INTEGER AS player_count
FROM {first_records}
LEFT JOIN (SELECT match_id, player_id, min(place) AS place FROM {player_mentions} GROUP BY ALL) USING (match_id)
GROUP BY match_id
