-- The event archive with its tag ids as a list that is never null.
SELECT *, coalesce([t.id FOR t IN tags IF t.id IS NOT NULL], []) AS tag_ids, tags[1].id AS first_tag
FROM match_events
