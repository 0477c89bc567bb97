"""Model training and prediction queries."""
