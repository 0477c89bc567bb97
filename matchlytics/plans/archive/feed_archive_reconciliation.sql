WITH archived AS (
    SELECT match_id, event_uid, (player_id, event_code, sub_event_code, list_sort(list_distinct(tag_ids))) AS a
    FROM {current_events} WHERE event_uid IS NOT NULL AND match_id IS NOT NULL
), fed AS (
    SELECT match_id, event_uid, (player_id, event_code, sub_event_code, list_sort(list_distinct(tag_ids))) AS f
    FROM {feed_events} WHERE event_uid IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY event_uid)
)
SELECT match_id,
       count(*) FILTER (f IS NULL) AS archive_only,
       count(*) FILTER (a IS NULL) AS feed_only,
       count(*) FILTER (a IS NOT DISTINCT FROM f) AS equal_events,
       count(*) - archive_only - feed_only - equal_events AS differing_events
FROM archived FULL JOIN fed USING (match_id, event_uid)
GROUP BY match_id
