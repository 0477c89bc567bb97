WITH pairings AS (
    SELECT match_id, max(team_id) FILTER (side = 'home') AS home_team, max(team_id) FILTER (side = 'away') AS away_team
    FROM {team_sheets}
    GROUP BY match_id
    HAVING count(*) = 2 AND home_team IS NOT NULL AND away_team IS NOT NULL
)
SELECT match_id, competition_id, kickoff, home_team, away_team,
       count(*) FILTER (scored AND team_id::VARCHAR = home_team)
           + count(*) FILTER (102 IN tag_ids AND team_id::VARCHAR = away_team) AS home_goals,
       count(*) FILTER (scored AND team_id::VARCHAR = away_team)
           + count(*) FILTER (102 IN tag_ids AND team_id::VARCHAR = home_team) AS away_goals,
       CASE sign(home_goals - away_goals) WHEN 1 THEN 'home' WHEN -1 THEN 'away' ELSE 'draw' END AS outcome
FROM pairings JOIN {first_records} USING (match_id) JOIN {current_events} USING (match_id)
GROUP BY match_id, competition_id, kickoff, home_team, away_team
