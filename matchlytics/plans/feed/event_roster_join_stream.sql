WITH matched AS (
    SELECT e.line_no, e.match_id, player_id, min(m.line_no) AS record_no
    FROM {feed_events} e
    LEFT JOIN {parsed_feed} m ON kind = 'match' AND m.match_id = e.match_id
          AND m.received_at BETWEEN e.received_at - INTERVAL 1 HOUR AND e.received_at + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT line_no, match_id, player_id, record_no AS record_line_no, team_id, side, is_starter
FROM matched LEFT JOIN (SELECT * FROM {feed_entries} WHERE is_first) USING (record_no, match_id, player_id)
