-- One row per delivered record and team.
SELECT record_no, match_id, team_pos, team.key AS team_id, team.value.side AS side,
       team.value.formation.bench AS bench, team.value.formation.lineup AS lineup,
       team.value.formation.substitutions AS substitutions
FROM (SELECT seq AS record_no, match_id, unnest(map_entries(teams_data)) AS team,
             generate_subscripts(map_entries(teams_data), 1) AS team_pos
      FROM match_records)
