-- The line number of each match's last record in the feed.
SELECT match_id, max(line_no) AS record_no FROM {parsed_feed} WHERE kind = 'match' GROUP BY match_id
