-- The roster entries, with both weights, of the table sheets, which the enclosing statement defines.
WITH listed AS (
    SELECT record_no, match_id, team_pos, team_id, side, false AS is_starter,
           unnest(bench, recursive := true), generate_subscripts(bench, 1) AS list_pos
    FROM sheets
    UNION ALL
    SELECT record_no, match_id, team_pos, team_id, side, true,
           unnest(lineup, recursive := true), generate_subscripts(lineup, 1)
    FROM sheets
), swaps AS (
    SELECT record_no, team_pos, unnest(substitutions, recursive := true), generate_subscripts(substitutions, 1) AS sub_pos
    FROM sheets
), timed AS (
    SELECT l.*,
           arg_max(minute, sub_pos) FILTER (player_in = player_id) AS on_minute,
           arg_max(minute, sub_pos) FILTER (player_out = player_id) AS off_minute,
           arg_max(CASE WHEN player_out = player_id THEN minute / 90 ELSE (90 - minute) / 90 END, sub_pos) AS by_last_swap
    FROM listed l
    LEFT JOIN swaps s ON s.record_no = l.record_no AND s.team_pos = l.team_pos AND minute IS NOT NULL
                     AND (player_in = player_id OR player_out = player_id)
    WHERE player_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER (PARTITION BY record_no ORDER BY team_pos, is_starter, list_pos) - 1)::INTEGER AS roster_pos,
       coalesce(by_last_swap, CASE WHEN is_starter THEN 1.05e0 ELSE 0 END) AS weight_as_written,
       CASE WHEN by_last_swap IS NULL THEN weight_as_written
            ELSE (least(coalesce(off_minute, 90), 90) - least(coalesce(on_minute, 0), 90)) / 90 END AS weight
FROM timed
