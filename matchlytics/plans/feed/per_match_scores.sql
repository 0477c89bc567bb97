WITH grouped_events AS (SELECT struct_pack(match_id, player_id) AS grp, * FROM {feed_events})
SELECT match_id, player_id, team_id, fouls, own_goals, contribution, weight,
       coalesce(weight * contribution, contribution) AS normalized_contribution, performance
FROM {group_scores}
LEFT JOIN {last_match_lines} USING (match_id)
LEFT JOIN (SELECT * FROM {feed_entries} WHERE is_first) USING (record_no, match_id, player_id)
