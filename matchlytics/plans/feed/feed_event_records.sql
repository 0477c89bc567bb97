SELECT line_no, event_uid, match_id, team_id, player_id, event_code, event_name, sub_event_code, sub_event_name,
       match_period, event_sec, tag_ids,
       coordinates[1] AS start_x, coordinates[2] AS start_y, coordinates[3] AS end_x, coordinates[4] AS end_y
FROM {feed_events}
