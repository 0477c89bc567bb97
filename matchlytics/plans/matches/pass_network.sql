WITH followed AS (
    SELECT *, lead(team_id) OVER play AS next_team, lead(player_id) OVER play AS receiver_id
    FROM {timed_events}
    WINDOW play AS (PARTITION BY match_id, match_period ORDER BY event_sec, seq)
)
SELECT team_id, player_id AS passer_id, receiver_id, count(*) AS passes,
       count(*) FILTER (302 IN tag_ids) AS key_passes, count(DISTINCT match_id) AS match_count
FROM followed
WHERE event_code = 8 AND 1801 IN tag_ids AND next_team = team_id
  AND player_id != receiver_id AND player_id != 0 AND receiver_id != 0
GROUP BY ALL
