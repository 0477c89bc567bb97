SELECT match_id, player_id, fouls, own_goals FROM {match_scores}
