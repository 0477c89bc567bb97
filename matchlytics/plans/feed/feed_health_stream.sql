SELECT feed_name, time_bucket(INTERVAL 2 SECOND, received_at) AS batch_start,
       count(*) FILTER (kind = 'event') AS event_lines,
       count(*) FILTER (kind = 'match') AS match_lines,
       count(*) FILTER (kind = 'invalid') AS invalid_lines
FROM {parsed_feed}
GROUP BY ALL
