SELECT event_uid, match_id, player_id, event_code, tag_ids, status FROM {merged_events}
