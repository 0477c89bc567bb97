SELECT line_no, kind, match_id, CASE WHEN kind = 'event' THEN integers['playerId'] END AS player_id,
       CASE WHEN kind = 'invalid' THEN line_text END AS raw_text
FROM {parsed_feed}
