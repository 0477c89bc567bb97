WITH played AS (
    SELECT match_id, player_id, sum(minutes) AS match_minutes
    FROM {player_minutes}
    WHERE minutes > 0 AND player_id != 0 AND match_id IN (SELECT match_id FROM match_events)
    GROUP BY ALL
)
SELECT player_id, sum(match_minutes)::BIGINT AS minutes,
       90 * coalesce(sum(passes), 0) / minutes AS passes_per_90,
       90 * coalesce(sum(key_passes), 0) / minutes AS key_passes_per_90,
       90 * coalesce(sum(duels_won), 0) / minutes AS duels_won_per_90,
       90 * coalesce(sum(shots), 0) / minutes AS shots_per_90,
       90 * coalesce(sum(goals), 0) / minutes AS goals_per_90,
       90 * coalesce(sum(fouls), 0) / minutes AS fouls_per_90
FROM played LEFT JOIN {match_scores} USING (match_id, player_id)
GROUP BY player_id
