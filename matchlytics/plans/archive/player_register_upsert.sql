WITH stored AS (
    SELECT DISTINCT player_id, player_name, birth_area, birth_date, foot, player_role, height_cm, passport_area, weight_kg
    FROM players
), sent AS (
    SELECT * EXCLUDE (line_no, score) FROM {player_register_load} QUALIFY line_no = max(line_no) OVER (PARTITION BY player_id)
)
SELECT *, 'kept' AS status FROM stored ANTI JOIN sent USING (player_id)
UNION ALL
SELECT *, 'inserted' FROM sent ANTI JOIN stored USING (player_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM sent INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM sent EXCEPT FROM stored) SEMI JOIN stored USING (player_id)
