-- The current events that have a place in the order of play.
SELECT * FROM {current_events}
WHERE match_id IS NOT NULL AND team_id IS NOT NULL AND match_period IS NOT NULL AND isfinite(event_sec)
