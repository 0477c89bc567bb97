SELECT player_id, m.match_id, m.events, s.contribution
FROM {match_scores} m JOIN {season_scores} s USING (player_id)
