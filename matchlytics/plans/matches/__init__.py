"""Match results, team reports and patterns of play."""
