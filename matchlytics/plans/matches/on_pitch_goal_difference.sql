WITH results AS {match_results}, acts AS (
    SELECT *, team_id::VARCHAR AS team FROM {current_events} JOIN results USING (match_id) WHERE team IN (home_team, away_team)
), credited AS (
    SELECT match_id, match_minute, team FROM acts WHERE scored
    UNION ALL
    SELECT match_id, match_minute, CASE team WHEN home_team THEN away_team ELSE home_team END FROM acts WHERE 102 IN tag_ids
)
SELECT p.match_id, team_id, player_id, minutes, count(*) FILTER (team = team_id) AS goals_for,
       count(*) FILTER (team != team_id) AS goals_against, goals_for - goals_against AS goal_difference
FROM {player_minutes} p
LEFT JOIN credited g ON g.match_id = p.match_id AND on_minute <= match_minute
                    AND (off_minute IS NULL OR match_minute < off_minute)
WHERE p.match_id IN (SELECT match_id FROM results)
GROUP BY p.match_id, team_id, player_id, minutes
