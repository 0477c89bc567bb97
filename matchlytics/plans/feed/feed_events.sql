-- The feed's event lines with typed fields.
SELECT line_no, feed_name, received_at, match_id,
       integers['id'] AS event_uid, integers['teamId'] AS team_id, integers['playerId'] AS player_id,
       TRY_CAST(integers['eventId'] AS INTEGER) AS event_code, texts['eventName'] AS event_name,
       TRY_CAST(integers['subEventId'] AS INTEGER) AS sub_event_code, texts['subEventName'] AS sub_event_name,
       texts['matchPeriod'] AS match_period,
       CASE WHEN json_type(members['eventSec']) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN members['eventSec']::DOUBLE END AS event_sec,
       coalesce([t::INTEGER FOR t IN json_extract(members['tags'], '$[*].id')
                 IF json_type(t) LIKE '%BIGINT' AND TRY_CAST(t AS INTEGER) IS NOT NULL], []) AS tag_ids,
       CASE WHEN json_type(members['tags'], '$[0].id') LIKE '%BIGINT'
            THEN TRY_CAST(members['tags'] -> '$[0].id' AS INTEGER) END AS first_tag,
       [CASE WHEN json_type(c) LIKE '%BIGINT' THEN TRY_CAST(c AS INTEGER) END
        FOR c IN json_extract(members['positions'], ['$[0].x', '$[0].y', '$[1].x', '$[1].y'])] AS coordinates
FROM {parsed_feed}
WHERE kind = 'event'
