WITH grouped_events AS (
    SELECT struct_pack(match_id, team_id) AS grp, * FROM {tagged_events} WHERE match_id IS NOT NULL AND team_id IS NOT NULL
)
SELECT match_id, team_id, passes, shots, fouls, own_goals,
       pass_accuracy, duel_effectiveness, shot_effectiveness, free_kick_effectiveness,
       passes / nullif(sum(passes) OVER (PARTITION BY match_id), 0) AS pass_share
FROM {group_scores}
