SELECT * FROM {free_kick_effectiveness} WHERE accurate_free_kicks > 0
