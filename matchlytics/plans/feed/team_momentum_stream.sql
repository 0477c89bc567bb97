SELECT match_id, match_period, team_id, window_sec, count(*) AS events,
       count(*) FILTER (event_code = 8) AS passes,
       count(*) FILTER (event_code = 8 AND 1801 IN tag_ids) AS accurate_passes,
       count(*) FILTER (event_code = 1 AND 703 IN tag_ids) AS duels_won,
       count(*) FILTER (event_code = 10) AS shots
FROM (SELECT *, floor(event_sec / 300)::BIGINT * 300 - unnest([0, 300, 600]) AS window_sec FROM {feed_events})
WHERE team_id IS NOT NULL AND match_period IS NOT NULL AND window_sec >= 0
GROUP BY ALL
