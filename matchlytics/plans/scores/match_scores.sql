-- All counters and scores of each player in each archived match.
WITH grouped_events AS (
    SELECT struct_pack(match_id, player_id) AS grp, *
    FROM {tagged_events}
    WHERE match_id IS NOT NULL AND player_id IS NOT NULL
)
SELECT * FROM {group_scores}
