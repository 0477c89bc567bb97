SELECT DISTINCT event_uid, match_id, player_id, event_code, sub_event_code,
       coalesce(array_to_string(list_sort(list_distinct(tag_ids)), ','), '') AS tag_set
FROM {feed_events}
WHERE event_uid IS NOT NULL
