SELECT * FROM {shot_effectiveness} WHERE shots_on_target > 0
