SELECT match_id, player_id, duels, duels_won, duels_neutral, duel_effectiveness, duel_effectiveness_as_written
FROM {match_scores}
WHERE duels > 0
