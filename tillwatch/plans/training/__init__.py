"""Model training, tuning and publishing, and rule-based labelling of training data."""
