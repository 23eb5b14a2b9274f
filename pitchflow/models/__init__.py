"""Models trained on the tables. Predictions for a match always come from a model that was not trained on it."""
