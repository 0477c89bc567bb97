-- The record that counts for each match.
SELECT * FROM match_records WHERE match_id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY match_id)
