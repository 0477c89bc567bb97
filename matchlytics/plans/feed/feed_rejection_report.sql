SELECT feed_name,
       CASE WHEN regexp_full_match(split_part(line_text, chr(10), 1), '\s*') THEN 'blank'
            WHEN TRY(json_type(split_part(line_text, chr(10), 1))) IS DISTINCT FROM 'OBJECT' THEN 'not_one_object'
            WHEN list_has_all(map_keys(members), ['matchId', 'playerId']) AND cardinality(members) = 12 THEN 'unusable_id'
            WHEN map_contains(members, 'wyId') AND cardinality(members) != 12 THEN 'unusable_id'
            WHEN map_contains(members, 'wyId') OR list_has_all(map_keys(members), ['matchId', 'playerId']) THEN 'wrong_key_count'
            ELSE 'missing_id' END AS reason,
       count(*) AS lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM {parsed_feed}
WHERE kind = 'invalid'
GROUP BY ALL
