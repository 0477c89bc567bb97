WITH marked AS (
    SELECT *, coalesce(event_code = 3 OR lag(event_code) OVER play = 10 OR lag(team_id) OVER play != team_id, true) AS starts
    FROM {timed_events}
    WHERE event_code IN (3, 8, 10)
    WINDOW play AS (PARTITION BY match_id, match_period ORDER BY event_sec, seq)
), numbered AS (
    SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY match_id, match_period ORDER BY event_sec, seq))::INTEGER AS chain_no
    FROM marked
)
SELECT match_id, match_period, chain_no, min(team_id) AS team_id, min(event_sec) AS start_sec, max(event_sec) AS end_sec,
       count(*) AS actions, count(*) FILTER (event_code = 8) AS passes,
       last(event_code ORDER BY event_sec, seq) = 10 AS ends_in_shot, bool_or(scored) AS scored
FROM numbered
GROUP BY match_id, match_period, chain_no
