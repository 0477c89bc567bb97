SELECT line_no, feed_name, match_id, match_period, event_sec,
       max(event_sec) OVER (PARTITION BY feed_name, match_id, match_period ORDER BY line_no) AS clock_sec
FROM {feed_events}
WHERE match_period IS NOT NULL
QUALIFY event_sec < clock_sec
