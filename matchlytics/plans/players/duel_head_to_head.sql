WITH sides AS (
    SELECT seq, match_id, match_period, event_sec, team_id, player_id, 703 IN tag_ids AS won
    FROM {timed_events} WHERE event_code = 1
), nearest AS (
    SELECT a.*, b.seq AS rival_seq
    FROM sides a JOIN sides b USING (match_id, match_period)
    WHERE a.team_id != b.team_id AND round(abs(a.event_sec - b.event_sec), 3) <= 1
    QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY round(abs(a.event_sec - b.event_sec), 3), b.seq) = 1
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS duels,
       count(*) FILTER (a.won AND NOT b.won) AS a_wins, count(*) FILTER (b.won AND NOT a.won) AS b_wins,
       duels - a_wins - b_wins AS undecided
FROM nearest a JOIN nearest b ON a.rival_seq = b.seq AND b.rival_seq = a.seq
WHERE a.player_id < b.player_id AND a.player_id != 0 AND b.player_id != 0
GROUP BY player_a, player_b
