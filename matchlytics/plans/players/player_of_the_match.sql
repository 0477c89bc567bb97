SELECT match_id, player_id, player_name, team_id, weight * contribution AS normalized_contribution
FROM {contribution_with_roster} LEFT JOIN players USING (player_id)
WHERE weight > 0 AND player_id != 0
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY round(weight * contribution, 9) DESC, player_id) = 1
