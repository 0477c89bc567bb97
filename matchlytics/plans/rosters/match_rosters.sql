SELECT match_id, roster_pos, team_id, player_id, is_starter, goals FROM {archived_entries}
