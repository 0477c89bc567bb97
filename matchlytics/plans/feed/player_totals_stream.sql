WITH grouped_events AS (SELECT struct_pack(player_id) AS grp, * FROM {feed_events})
SELECT player_id, player_name, coalesce(events, 0) AS events, coalesce(fouls, 0) AS fouls,
       coalesce(own_goals, 0) AS own_goals, coalesce(contribution, 0) AS contribution, last_seen
FROM {group_scores}
JOIN (SELECT player_id, max(received_at) AS last_seen FROM grouped_events GROUP BY player_id) USING (player_id)
FULL JOIN (SELECT DISTINCT * FROM players) USING (player_id)
