-- The last version of each archived event.
SELECT *, coalesce(event_code IN (3, 10) AND 101 IN tag_ids AND 1801 IN tag_ids, false) AS scored,
       CASE WHEN isfinite(event_sec) THEN
           CASE match_period WHEN '1H' THEN least(event_sec / 60, 45) WHEN '2H' THEN event_sec / 60 + 45
                             WHEN 'E1' THEN event_sec / 60 + 90 WHEN 'E2' THEN event_sec / 60 + 105 END
       END AS match_minute
FROM {tagged_events}
QUALIFY event_uid IS NULL OR seq = max(seq) OVER (PARTITION BY event_uid)
