-- The roster entries of every match line, whose line number is record_no.
WITH teams AS (
    SELECT line_no AS record_no, match_id, unnest(json_keys(members['teamsData'])) AS team_id,
           generate_subscripts(json_keys(members['teamsData']), 1) AS team_pos,
           unnest(json_extract(members['teamsData'], '$.*')) AS team
    FROM {parsed_feed} WHERE kind = 'match'
), sheets AS (
    SELECT record_no, match_id, team_pos, team_id,
           CASE WHEN json_type(team, '$.side') = 'VARCHAR' THEN team ->> '$.side' END AS side,
           [[struct_pack(player_id := CASE WHEN json_type(p, '$.playerId') LIKE '%BIGINT' THEN TRY_CAST(p ->> 'playerId' AS BIGINT) END,
                         goals := CASE WHEN json_type(p, '$.goals') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN p ->> 'goals' END)
             FOR p IN json_extract(squad, '$[*]')]
            FOR squad IN json_extract(team, ['$.formation.bench', '$.formation.lineup'])] AS squads,
           squads[1] AS bench, squads[2] AS lineup,
           [[CASE WHEN json_type(v) LIKE '%BIGINT' THEN TRY_CAST(v AS BIGINT) END
             FOR v IN json_extract(s, ['$.playerIn', '$.playerOut', '$.minute'])]
            FOR s IN json_extract(team, '$.formation.substitutions[*]')] AS triples,
           [struct_pack(player_in := t[1], player_out := t[2], minute := t[3]) FOR t IN triples] AS substitutions
    FROM teams
)
SELECT *, row_number() OVER (PARTITION BY record_no, player_id ORDER BY roster_pos) = 1 AS is_first FROM {sheet_entries}
