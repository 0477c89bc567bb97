SELECT archive_file,
       count(*) AS events,
       count(*) FILTER (match_id IS NULL OR player_id IS NULL) AS missing_ids,
       count(*) FILTER (player_id = 0) AS placeholder_player,
       count(*) FILTER (player_id != 0 AND player_id NOT IN (SELECT player_id FROM players)) AS unregistered_player,
       count(match_id) FILTER (match_id NOT IN (SELECT match_id FROM {first_records})) AS unknown_match,
       count(event_uid) FILTER (seq > first_seq) AS repeated,
       count(*) FILTER (event_code IN (3, 8, 10) AND NOT list_has_any(tag_ids, [1801, 1802])) AS no_accuracy_tag,
       count(*) FILTER (list_has_all(tag_ids, [1801, 1802])) AS both_accuracy_tags,
       count(*) FILTER (event_code = 1 AND NOT list_has_any(tag_ids, [701, 702, 703])) AS no_duel_outcome
FROM (SELECT *, min(seq) OVER (PARTITION BY event_uid) AS first_seq FROM {tagged_events})
GROUP BY archive_file
