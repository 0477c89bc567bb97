WITH folded AS (
    SELECT *, list_reduce(list_prepend(0e0, list(performance) OVER (PARTITION BY player_id ORDER BY match_no)),
                          lambda rating, latest: (rating + latest) / 2) AS rating_after
    FROM {player_form}
)
SELECT player_id, match_id, kickoff, performance,
       lag(rating_after, 1, 0) OVER (PARTITION BY player_id ORDER BY match_no) AS rating_before, rating_after
FROM folded
