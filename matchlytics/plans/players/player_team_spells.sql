WITH listed AS (
    SELECT match_id, player_id, arg_min(team_id, roster_pos) AS team_id FROM {match_rosters} WHERE player_id != 0 GROUP BY ALL
), moves AS (
    SELECT match_id, player_id, team_id, kickoff, performance,
           team_id IS DISTINCT FROM lag(team_id) OVER (PARTITION BY player_id ORDER BY kickoff, match_id) AS moved
    FROM listed JOIN {first_records} USING (match_id) LEFT JOIN {player_performance} USING (match_id, player_id)
    WHERE kickoff IS NOT NULL
), numbered AS (
    SELECT *, (sum(moved::INTEGER) OVER (PARTITION BY player_id ORDER BY kickoff, match_id))::INTEGER AS spell_no FROM moves
)
SELECT player_id, spell_no, team_id, min(kickoff) AS valid_from,
       lead(min(kickoff)) OVER (PARTITION BY player_id ORDER BY spell_no) AS valid_to,
       count(*) AS matches_listed, count(performance) AS matches_played, avg(performance) AS mean_performance
FROM numbered
GROUP BY player_id, spell_no, team_id
