-- All counters and scores of each player over all archived matches pooled.
WITH grouped_events AS (
    SELECT struct_pack(player_id) AS grp, * FROM {tagged_events} WHERE match_id IS NOT NULL AND player_id IS NOT NULL
)
SELECT * FROM {group_scores}
