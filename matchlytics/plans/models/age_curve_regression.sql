-- The curvature is the slope between what a straight line in age leaves unexplained of performance and of age squared.
WITH ages AS (
    SELECT player_role, performance AS y, (kickoff::DATE - TRY_CAST(birth_date AS DATE)) / 365.25e0 - 27 AS a
    FROM {player_form} JOIN (SELECT DISTINCT * FROM players) USING (player_id)
    WHERE player_role IS NOT NULL AND regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND a IS NOT NULL
), residuals AS (
    SELECT *,
           y - regr_intercept(y, a) OVER role - a * regr_slope(y, a) OVER role AS y_left,
           a * a - regr_intercept(a * a, a) OVER role - a * regr_slope(a * a, a) OVER role AS square_left
    FROM ages WINDOW role AS (PARTITION BY player_role)
), bent AS (
    SELECT *, CASE WHEN count(DISTINCT a) OVER role >= 3 THEN regr_slope(y_left, square_left) OVER role END AS bend
    FROM residuals WINDOW role AS (PARTITION BY player_role)
)
SELECT player_role, count(*) AS appearances, regr_intercept(y - bend * a * a, a) AS level_at_27,
       regr_slope(y - bend * a * a, a) AS slope, any_value(bend) AS curvature
FROM bent
GROUP BY player_role
