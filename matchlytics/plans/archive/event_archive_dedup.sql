SELECT seq, event_uid, match_id, player_id, event_code, tag_ids,
       coalesce(versions, 1) AS versions, coalesce(variants > 1, false) AS corrected
FROM {current_events}
LEFT JOIN (SELECT event_uid, count(*) AS versions, count(DISTINCT (match_id, player_id, event_code, tag_ids)) AS variants
           FROM {tagged_events} GROUP BY event_uid) USING (event_uid)
