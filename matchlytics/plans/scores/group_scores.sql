-- Counters and scores under both profiles for each group grp of the table grouped_events,
-- which the enclosing statement defines. printf rounds a double's exact value, ties to even.
WITH group_counts AS (
    SELECT grp,
           count(*) AS events,
           count(*) FILTER (event_code = 8) AS passes,
           count(*) FILTER (event_code = 8 AND 1801 IN tag_ids AND 302 NOT IN tag_ids) AS accurate_normal_passes,
           count(*) FILTER (event_code = 8 AND 1801 IN tag_ids AND 302 IN tag_ids) AS accurate_key_passes,
           count(*) FILTER (event_code = 8 AND 302 NOT IN tag_ids) AS normal_passes,
           count(*) FILTER (event_code = 8 AND 302 IN tag_ids) AS key_passes,
           count(*) FILTER (event_code = 1) AS duels,
           count(*) FILTER (event_code = 1 AND 702 IN tag_ids) AS duels_neutral,
           count(*) FILTER (event_code = 1 AND 703 IN tag_ids) AS duels_won,
           count(*) FILTER (event_code = 1 AND first_tag = 702) AS neutral_first,
           count(*) FILTER (event_code = 1 AND first_tag = 703) AS won_first,
           count(*) FILTER (event_code = 10) AS shots,
           count(*) FILTER (event_code = 10 AND 1801 IN tag_ids) AS shots_on_target,
           count(*) FILTER (event_code = 10 AND 1802 IN tag_ids) AS shots_off_target,
           count(*) FILTER (event_code = 10 AND 1801 IN tag_ids AND 101 IN tag_ids) AS shot_goals,
           count(*) FILTER (event_code = 3 AND 1802 IN tag_ids) AS inaccurate_free_kicks,
           count(*) FILTER (event_code = 3 AND 1801 IN tag_ids) AS accurate_free_kicks,
           count(*) FILTER (event_code = 3 AND sub_event_code = 35 AND 1801 IN tag_ids AND 101 IN tag_ids) AS penalty_goals,
           count(*) FILTER (event_code IN (3, 10) AND 1801 IN tag_ids AND 101 IN tag_ids) AS goals,
           count(*) FILTER (event_code = 2) AS fouls,
           count(*) FILTER (102 IN tag_ids) AS own_goals
    FROM grouped_events
    GROUP BY grp
), group_ratios AS (
    SELECT *,
           printf('%.5f', (accurate_normal_passes + 2 * accurate_key_passes)
                          / nullif(normal_passes + 2 * key_passes, 0))::DOUBLE AS pass_accuracy,
           printf('%.5f', (duels_won + duels_neutral / 2) / nullif(duels, 0))::DOUBLE AS duel_effectiveness,
           printf('%.5f', (won_first + neutral_first / 2) / nullif(duels, 0))::DOUBLE AS duel_effectiveness_as_written,
           printf('%.5f', (shot_goals + (shots_on_target - shot_goals) / 2) / nullif(shots, 0))::DOUBLE AS shot_effectiveness,
           printf('%.5f', (accurate_free_kicks + penalty_goals)
                          / nullif(accurate_free_kicks + inaccurate_free_kicks, 0))::DOUBLE AS free_kick_effectiveness
    FROM group_counts
)
SELECT unnest(grp), * EXCLUDE (grp),
       printf('%.5f', coalesce(pass_accuracy, 0) + coalesce(duel_effectiveness, 0))::DOUBLE AS two_ratios,
       printf('%.5f', two_ratios + coalesce(shot_effectiveness, 0))::DOUBLE AS three_ratios,
       printf('%.5f', (three_ratios + coalesce(free_kick_effectiveness, 0)) / 4)::DOUBLE AS contribution,
       contribution * (1 - 0.005e0 * fouls - 0.05e0 * own_goals) AS performance,
       printf('%.5f', pass_accuracy + duel_effectiveness_as_written)::DOUBLE AS two_ratios_as_written,
       CASE WHEN shots_on_target > 0
            THEN printf('%.5f', (two_ratios_as_written + shot_effectiveness) / 4)::DOUBLE END AS contribution_as_written
FROM group_ratios
