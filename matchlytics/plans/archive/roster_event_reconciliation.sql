WITH acted AS (
    SELECT match_id, player_id, count(*) AS events, count(*) FILTER (scored) AS event_goals
    FROM {current_events} GROUP BY ALL
), on_sheet AS (
    SELECT match_id, player_id, roster_pos,
           CASE WHEN regexp_full_match(goals, '[0-9]{1,9}') THEN goals::INTEGER WHEN goals = 'null' THEN 0 END AS roster_goals
    FROM {match_rosters}
    QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY roster_pos) = 1
)
SELECT match_id, player_id,
       CASE WHEN roster_pos IS NULL THEN 'unlisted'
            WHEN events IS NOT NULL AND played IS NULL THEN 'not_on_pitch'
            WHEN roster_goals != coalesce(event_goals, 0) THEN 'goals_differ' END AS problem,
       coalesce(events, 0) AS events, coalesce(event_goals, 0) AS event_goals, roster_goals
FROM (SELECT * FROM acted FULL JOIN on_sheet USING (match_id, player_id))
LEFT JOIN (SELECT DISTINCT match_id, player_id, true AS played FROM {player_minutes}) USING (match_id, player_id)
WHERE player_id != 0 AND problem IS NOT NULL
  AND match_id IN (SELECT match_id FROM acted INTERSECT SELECT match_id FROM on_sheet)
