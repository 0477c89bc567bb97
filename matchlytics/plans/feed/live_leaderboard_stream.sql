WITH grouped_events AS (SELECT struct_pack(feed_name, match_id, player_id) AS grp, * FROM {feed_events} WHERE player_id != 0)
SELECT feed_name,
       (row_number() OVER (PARTITION BY feed_name ORDER BY round(performance, 8) DESC, match_id, player_id))::INTEGER AS place,
       match_id, player_id, performance
FROM {group_scores}
QUALIFY place <= 10
