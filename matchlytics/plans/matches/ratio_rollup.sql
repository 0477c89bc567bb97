WITH grouped_events AS (
    SELECT unnest([
               struct_pack(grain := 'player', competition_id, team_id, player_id),
               struct_pack(grain := 'team', competition_id, team_id, player_id := NULL),
               struct_pack(grain := 'competition', competition_id, team_id := NULL, player_id := NULL),
               struct_pack(grain := 'all', competition_id := NULL, team_id := NULL, player_id := NULL)
           ]) AS grp, event_code, sub_event_code, tag_ids, first_tag
    FROM {tagged_events} JOIN {first_records} USING (match_id)
    WHERE competition_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
)
SELECT grain, competition_id, team_id, player_id, events,
       pass_accuracy, duel_effectiveness, shot_effectiveness, free_kick_effectiveness
FROM {group_scores}
