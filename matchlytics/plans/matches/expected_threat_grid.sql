WITH RECURSIVE placed AS (
    SELECT scored, event_code = 8 AND 1801 IN tag_ids AS completed,
           [CASE WHEN p.x BETWEEN 0 AND 100 AND p.y BETWEEN 0 AND 100 THEN [least(p.x // 10, 9), least(p.y // 10, 9)] END
            FOR p IN positions] AS cells
    FROM {current_events} WHERE event_code IN (8, 10)
), steps AS (
    SELECT 0 AS step, cells[1] AS cell, count(*) AS actions, count(*) FILTER (scored) AS goals, 0e0 AS threat
    FROM placed WHERE cell IS NOT NULL GROUP BY cell
    UNION ALL
    SELECT here.step + 1, here.cell, here.actions, here.goals, (here.goals + coalesce(sum(there.threat), 0)) / here.actions
    FROM steps here
    JOIN placed ON cells[1] = here.cell
    LEFT JOIN steps there ON there.cell = CASE WHEN completed THEN cells[2] END
    WHERE here.step < 10
    GROUP BY here.step, here.cell, here.actions, here.goals
)
SELECT cell[1] AS cell_x, cell[2] AS cell_y, actions, goals, threat FROM steps WHERE step = 10
