WITH play AS {timed_events}, outcomes AS (
    SELECT p.player_id, round(s.event_sec - p.event_sec, 3) <= 10 AS in_time, s.scored
    FROM play p
    LEFT JOIN play s ON s.event_code = 10 AND s.match_id = p.match_id AND s.match_period = p.match_period
                    AND s.team_id = p.team_id AND (s.event_sec, s.seq) > (p.event_sec, p.seq)
    WHERE p.event_code = 8 AND 302 IN p.tag_ids AND p.player_id != 0
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY s.event_sec, s.seq) = 1
)
SELECT player_id, count(*) AS key_passes, count(*) FILTER (in_time) AS led_to_shot,
       count(*) FILTER (in_time AND scored) AS led_to_goal, led_to_shot / key_passes AS shot_rate
FROM outcomes
GROUP BY player_id
