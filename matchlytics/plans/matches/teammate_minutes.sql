WITH spells AS (
    SELECT match_id, team_id, player_id, performance,
           least(on_minute, 90) AS spell_start, least(coalesce(off_minute, 90), 90) AS spell_end
    FROM {player_minutes} LEFT JOIN {player_performance} USING (match_id, player_id)
    WHERE player_id != 0
)
SELECT team_id, a.player_id AS player_a, b.player_id AS player_b, count(*) AS matches_together,
       sum(least(a.spell_end, b.spell_end) - greatest(a.spell_start, b.spell_start))::BIGINT AS minutes_together,
       avg(a.performance + b.performance) / 2 AS pair_performance
FROM spells a JOIN spells b USING (match_id, team_id)
WHERE a.player_id < b.player_id AND least(a.spell_end, b.spell_end) > greatest(a.spell_start, b.spell_start)
GROUP BY ALL
