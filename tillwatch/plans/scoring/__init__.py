"""Jobs that score with published models and serve their predictions."""
