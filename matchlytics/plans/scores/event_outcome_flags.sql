SELECT seq,
       CASE event_code WHEN 1 THEN 'duel' WHEN 2 THEN 'foul' WHEN 3 THEN 'free_kick'
                       WHEN 8 THEN 'pass' WHEN 10 THEN 'shot' ELSE 'other' END AS event_kind,
       1801 IN tag_ids AS accurate,
       1802 IN tag_ids AS inaccurate,
       302 IN tag_ids AS key_pass,
       101 IN tag_ids AS goal,
       102 IN tag_ids AS own_goal,
       CASE WHEN event_kind != 'pass' THEN NULL
            WHEN accurate AND key_pass THEN 'accurate_key'
            WHEN accurate THEN 'accurate_normal'
            WHEN key_pass THEN 'failed_key'
            ELSE 'failed_normal' END AS pass_class,
       event_kind = 'duel' AND 703 IN tag_ids AS duel_won,
       event_kind = 'duel' AND 702 IN tag_ids AS duel_neutral,
       event_kind = 'free_kick' AND coalesce(sub_event_code = 35, false) AND accurate AND goal AS penalty_goal
FROM {tagged_events}
