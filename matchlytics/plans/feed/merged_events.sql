-- The archive's events with the feed's last versions merged in.
WITH versions AS (
    SELECT event_uid, match_id, player_id, event_code, sub_event_code, tag_ids, first_tag, false AS fed, seq AS position
    FROM {tagged_events}
    UNION ALL
    SELECT event_uid, match_id, player_id, event_code, sub_event_code, tag_ids, first_tag, true, line_no FROM {feed_events}
)
SELECT *, CASE WHEN NOT fed THEN 'kept' WHEN bool_and(fed) OVER (PARTITION BY event_uid) THEN 'inserted'
               ELSE 'replaced' END AS status
FROM versions
WHERE event_uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY fed DESC, position DESC) = 1
