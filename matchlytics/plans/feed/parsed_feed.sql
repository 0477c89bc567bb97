-- Every feed line with its kind and match id. Its top-level members are given as JSON, and also
-- as integers and texts where they are such. Of a repeated key the last value counts.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(split_part(line_text, chr(10), 1)) THEN split_part(line_text, chr(10), 1) END AS body,
           list_reverse(json_keys(body)) AS names, list_reverse(json_extract(body, '$.*')) AS items
    FROM feed_lines
), pairs AS (
    SELECT line_no, feed_name, received_at, line_text,
           [struct_pack(k := name, v := items[list_position(names, name)]) FOR name IN list_distinct(names)] AS kv
    FROM objects
), typed AS (
    SELECT * EXCLUDE (kv), map_from_entries(kv) AS members,
           map_from_entries([(m.k, TRY_CAST(m.v AS BIGINT)) FOR m IN kv IF json_type(m.v) LIKE '%BIGINT']) AS integers,
           map_from_entries([(m.k, m.v ->> '$') FOR m IN kv IF json_type(m.v) = 'VARCHAR']) AS texts
    FROM pairs
)
SELECT *,
       CASE WHEN cardinality(members) = 12 AND integers['playerId'] IS NOT NULL AND integers['matchId'] IS NOT NULL THEN 'event'
            WHEN cardinality(members) != 12 AND integers['wyId'] IS NOT NULL THEN 'match'
            ELSE 'invalid' END AS kind,
       CASE kind WHEN 'event' THEN integers['matchId'] WHEN 'match' THEN integers['wyId'] END AS match_id
FROM typed
