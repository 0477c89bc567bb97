WITH RECURSIVE members AS (
    SELECT DISTINCT team_id, player_id FROM {match_rosters} WHERE player_id != 0
), links AS (
    SELECT DISTINCT a.team_id, b.team_id AS other FROM members a JOIN members b USING (player_id)
), reach AS (
    SELECT team_id, min(player_id) AS reached FROM members GROUP BY team_id
    UNION
    SELECT other, reached FROM reach JOIN links USING (team_id)
)
SELECT DISTINCT player_id, group_id,
       count(DISTINCT player_id) OVER (PARTITION BY group_id) AS group_players,
       count(DISTINCT team_id) OVER (PARTITION BY group_id) AS group_teams
FROM members JOIN (SELECT team_id, min(reached) AS group_id FROM reach GROUP BY team_id) USING (team_id)
