SELECT archive_file, run_id, match_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS events
FROM {events_in_runs}
GROUP BY ALL
