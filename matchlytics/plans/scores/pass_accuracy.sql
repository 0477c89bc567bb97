SELECT match_id, player_id, normal_passes, key_passes, pass_accuracy FROM {match_scores} WHERE passes > 0
