WITH RECURSIVE sides AS (
    SELECT kickoff::DATE AS match_day, dense_rank() OVER (ORDER BY kickoff::DATE) AS day_no,
           unnest([home_team, away_team]) AS team_id, unnest([away_team, home_team]) AS opponent,
           unnest(CASE outcome WHEN 'home' THEN [1, 0] WHEN 'away' THEN [0, 1] ELSE [0.5e0, 0.5e0] END) AS result
    FROM {match_results} WHERE kickoff IS NOT NULL
), steps AS (
    SELECT DISTINCT 0 AS step, team_id, NULL::DATE AS match_day, 0::BIGINT AS played,
           1500e0 AS rating_before, 1500e0 AS rating_after
    FROM sides
    UNION ALL
    SELECT own.step + 1, own.team_id, max(s.match_day), count(s.result), own.rating_after,
           own.rating_after
               + coalesce(sum(20 * (s.result - 1 / (1 + pow(10, (other.rating_after - own.rating_after) / 400)))), 0)
    FROM steps own
    LEFT JOIN sides s ON s.team_id = own.team_id AND s.day_no = own.step + 1
    LEFT JOIN steps other ON other.team_id = s.opponent
    WHERE own.step < (SELECT max(day_no) FROM sides)
    GROUP BY own.step, own.team_id, own.rating_after
)
SELECT team_id, match_day, played, rating_before, rating_after FROM steps WHERE played > 0
