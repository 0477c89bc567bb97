-- The lines of the rebuilt feed without their text, whose spacing and number format are open.
WITH runs AS {events_in_runs}, lines AS (
    SELECT archive_file, run_id, 'event' AS kind, match_id, seq AS source_seq FROM runs
    UNION ALL
    SELECT archive_file, run_id, 'match', match_id, r.seq FROM runs JOIN {first_records} r USING (match_id) WHERE starts
)
SELECT *, row_number() OVER (PARTITION BY archive_file ORDER BY run_id, kind DESC, source_seq) AS line_pos FROM lines
