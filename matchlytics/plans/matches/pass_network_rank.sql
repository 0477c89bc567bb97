-- A player without passes hands on to the whole team, which is written here as links to everybody.
WITH RECURSIVE network AS {pass_network}, members AS (
    SELECT *, count(*) OVER (PARTITION BY team_id) AS size
    FROM (SELECT team_id, passer_id AS player_id FROM network UNION SELECT team_id, receiver_id FROM network)
), links AS (
    SELECT team_id, passer_id AS player_id, receiver_id, passes / sum(passes) OVER (PARTITION BY team_id, passer_id) AS part
    FROM network
    UNION ALL
    SELECT team_id, a.player_id, b.player_id, 1 / a.size
    FROM members a JOIN members b USING (team_id)
    WHERE NOT EXISTS (FROM network n WHERE n.team_id = a.team_id AND n.passer_id = a.player_id)
), steps AS (
    SELECT 0 AS step, team_id, player_id, size, 1 / size AS centrality FROM members
    UNION ALL
    SELECT step + 1, team_id, player_id, size, 0.15e0 / size + 0.85e0 * coalesce(handed, 0)
    FROM steps
    LEFT JOIN (SELECT team_id, receiver_id AS player_id, sum(centrality * part) AS handed
               FROM steps JOIN links USING (team_id, player_id) GROUP BY team_id, receiver_id) USING (team_id, player_id)
    WHERE step < 20
)
SELECT team_id, player_id, centrality FROM steps WHERE step = 20
