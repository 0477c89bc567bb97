SELECT match_id, roster_pos, team_id, player_id, weight, weight_as_written FROM {archived_entries}
