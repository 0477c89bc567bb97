WITH sides AS (
    SELECT competition_id, unnest([home_team, away_team]) AS team_id,
           unnest([home_goals, away_goals]) AS made, unnest([away_goals, home_goals]) AS let_in
    FROM {match_results} WHERE competition_id IS NOT NULL
), totals AS (
    SELECT competition_id, team_id, count(*) AS played, count(*) FILTER (made > let_in) AS won,
           count(*) FILTER (made = let_in) AS drawn, count(*) FILTER (made < let_in) AS lost,
           sum(made)::BIGINT AS goals_for, sum(let_in)::BIGINT AS goals_against, 3 * won + drawn AS points
    FROM sides GROUP BY competition_id, team_id
)
SELECT *, (rank() OVER (PARTITION BY competition_id
                        ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC))::INTEGER AS place
FROM totals
