SELECT DISTINCT match_id, team_id, player_id, coalesce(on_minute, 0) AS on_minute, off_minute,
       greatest(least(coalesce(off_minute, 90), 90) - least(coalesce(on_minute, 0), 90), 0) AS minutes
FROM {archived_entries}
WHERE is_starter OR on_minute IS NOT NULL
