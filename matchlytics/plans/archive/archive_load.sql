-- JSON text casts to an integer only if it is one; quoted digits and fractions are ruled out first.
WITH elements AS (
    SELECT file_name, record_kind, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INTEGER AS element_pos
    FROM (SELECT *, CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS items FROM archive_files)
), numbers AS (
    SELECT *, [CASE WHEN json_type(v) LIKE '%BIGINT' THEN TRY_CAST(v AS BIGINT) END FOR v IN json_extract(
                  item, ['$.matchId', '$.id', '$.playerId', '$.eventId', '$.subEventId', '$.wyId'])] AS ids
    FROM elements WHERE json_type(item) = 'OBJECT'
)
SELECT file_name, element_pos, record_kind, ids[1] AS match_id, ids[2] AS event_uid, ids[3] AS player_id,
       TRY_CAST(ids[4] AS INTEGER) AS event_code, TRY_CAST(ids[5] AS INTEGER) AS sub_event_code,
       coalesce(json_array_length(item, '$.tags'), 0)::INTEGER AS entries
FROM numbers WHERE record_kind = 'events'
UNION ALL
SELECT file_name, element_pos, record_kind, ids[6], NULL, NULL, NULL, NULL,
       (len(json_extract(item, '$.teamsData.*.formation.bench[*]'))
        + len(json_extract(item, '$.teamsData.*.formation.lineup[*]')))::INTEGER
FROM numbers WHERE record_kind = 'matches'
