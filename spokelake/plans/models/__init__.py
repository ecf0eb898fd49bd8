"""Model training and scoring on the published tables."""
