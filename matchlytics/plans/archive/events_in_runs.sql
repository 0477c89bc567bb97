-- Every archived event with the number of its run.
SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY archive_file ORDER BY seq))::BIGINT AS run_id
FROM (SELECT *, row_number() OVER file = 1 OR match_id IS DISTINCT FROM lag(match_id) OVER file AS starts
      FROM match_events
      WINDOW file AS (PARTITION BY archive_file ORDER BY seq))
