WITH swaps AS (
    SELECT match_id, team_id, (generate_subscripts(substitutions, 1) - 1)::INTEGER AS sub_pos,
           unnest(substitutions, recursive := true)
    FROM {team_sheets}
), attempts AS (
    SELECT match_id, team_id::VARCHAR AS team, match_minute AS taken FROM {current_events} WHERE event_code = 10
)
SELECT match_id, team_id, sub_pos, player_in, player_out, minute AS sub_minute,
       count(*) FILTER (team = team_id AND minute - 15 <= taken AND taken < minute) AS shots_for_before,
       count(*) FILTER (team = team_id AND minute <= taken AND taken < minute + 15) AS shots_for_after,
       count(*) FILTER (team != team_id AND minute - 15 <= taken AND taken < minute) AS shots_against_before,
       count(*) FILTER (team != team_id AND minute <= taken AND taken < minute + 15) AS shots_against_after
FROM swaps LEFT JOIN attempts USING (match_id)
WHERE minute IS NOT NULL
GROUP BY ALL
