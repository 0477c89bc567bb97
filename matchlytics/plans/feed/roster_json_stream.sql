SELECT record_no AS line_no, roster_pos, match_id, player_id, weight_as_written AS contri, team_id FROM {feed_entries}
