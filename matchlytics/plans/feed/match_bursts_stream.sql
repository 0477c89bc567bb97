WITH gaps AS (
    SELECT feed_name, match_id, received_at, kind,
           received_at - lag(received_at) OVER (PARTITION BY feed_name, match_id ORDER BY received_at) AS gap
    FROM {parsed_feed} WHERE kind != 'invalid'
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 SECOND) OVER (PARTITION BY feed_name, match_id ORDER BY received_at) AS burst
    FROM gaps
)
SELECT feed_name, match_id, min(received_at) AS burst_start, max(received_at) AS burst_end,
       count(*) FILTER (kind = 'event') AS event_lines, count(*) FILTER (kind = 'match') AS match_lines
FROM numbered
GROUP BY feed_name, match_id, burst
