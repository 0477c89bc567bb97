WITH grouped_events AS (
    SELECT struct_pack(batch_start := time_bucket(INTERVAL 2 SECOND, received_at), match_id, player_id) AS grp, *
    FROM {feed_events}
), scored AS (
    SELECT batch_start, s.match_id, player_id, contribution_as_written AS contribution, max(line_no) AS record_no
    FROM {group_scores} s
    LEFT JOIN {parsed_feed} m ON kind = 'match' AND m.match_id = s.match_id AND received_at < batch_start + INTERVAL 2 SECOND
    WHERE contribution_as_written IS NOT NULL
    GROUP BY ALL
)
SELECT batch_start, match_id, player_id, contribution, weight_as_written AS weight,
       coalesce(weight_as_written * contribution, contribution) AS normalized_contribution
FROM scored LEFT JOIN (SELECT * FROM {feed_entries} WHERE is_first) USING (record_no, match_id, player_id)
