SELECT e.seq, e.match_id, player_id, r.seq AS record_seq, competition_id, gameweek, kickoff, venue, side
FROM match_events e
LEFT JOIN {first_records} r ON r.match_id = e.match_id
LEFT JOIN {team_sheets} t ON t.match_id = e.match_id AND t.team_id = e.team_id::VARCHAR
