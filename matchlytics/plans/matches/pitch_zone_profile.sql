WITH grouped_events AS (
    SELECT struct_pack(team_id, zone_x := least(positions[1].x // 20, 4), zone_y := least(positions[1].y // 20, 4)) AS grp, *
    FROM {tagged_events}
    WHERE team_id IS NOT NULL AND positions[1].x BETWEEN 0 AND 100 AND positions[1].y BETWEEN 0 AND 100
)
SELECT team_id, zone_x, zone_y, events, events / sum(events) OVER (PARTITION BY team_id) AS event_share,
       pass_accuracy, duel_effectiveness, shot_effectiveness
FROM {group_scores}
