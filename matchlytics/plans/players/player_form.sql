SELECT player_id, match_id, kickoff, (row_number() OVER career)::INTEGER AS match_no, performance,
       lag(performance) OVER career AS previous_performance,
       avg(performance) OVER (career ROWS 4 PRECEDING) AS form
FROM {player_performance} JOIN {first_records} USING (match_id)
WHERE player_id != 0 AND kickoff IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY kickoff, match_id)
