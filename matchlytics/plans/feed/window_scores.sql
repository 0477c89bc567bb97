-- All counters and scores of each player in each two-second window.
WITH grouped_events AS (
    SELECT struct_pack(batch_start := time_bucket(INTERVAL 2 SECOND, received_at), player_id) AS grp, * FROM {feed_events}
)
SELECT * FROM {group_scores}
