"""Feature tables for scoring and training, and feature monitoring reports."""
