WITH RECURSIVE met AS (
    SELECT unnest([player_a, player_b]) AS player_id, unnest([player_b, player_a]) AS opponent, duels AS n,
           unnest([a_wins, b_wins]) + undecided / 2 AS points
    FROM {duel_head_to_head}
), steps AS (
    SELECT 0 AS step, player_id, sum(n)::BIGINT AS duels, sum(points) AS duel_points, 1e0 AS strength
    FROM met GROUP BY player_id
    UNION ALL
    SELECT own.step + 1, own.player_id, own.duels, own.duel_points,
           (own.duel_points + 1) / (2 / (own.strength + 1) + sum(n / (own.strength + other.strength)))
    FROM steps own JOIN met ON met.player_id = own.player_id JOIN steps other ON other.player_id = met.opponent
    WHERE own.step < 20
    GROUP BY own.step, own.player_id, own.duels, own.duel_points, own.strength
)
SELECT player_id, duels, duel_points, strength FROM steps WHERE step = 20
