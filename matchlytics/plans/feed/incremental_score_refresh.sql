WITH grouped_events AS (
    SELECT struct_pack(match_id, player_id) AS grp, * FROM {merged_events} WHERE match_id IS NOT NULL AND player_id IS NOT NULL
), sent AS (
    SELECT event_uid, match_id FROM {feed_events} WHERE event_uid IS NOT NULL
), touched AS (
    SELECT match_id FROM sent
    UNION
    SELECT match_id FROM {current_events} SEMI JOIN sent USING (event_uid) WHERE match_id IS NOT NULL
)
SELECT match_id, player_id, contribution, performance, match_id IN (FROM touched) AS refreshed FROM {group_scores}
