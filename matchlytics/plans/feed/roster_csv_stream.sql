SELECT match_id, roster_pos, player_id, weight_as_written AS contri, team_id, nullif(goals, '') AS goals
FROM {feed_entries} JOIN {last_match_lines} USING (match_id, record_no)
