"""Statistical models of shots, passes, players and matches, fitted on Spark."""
