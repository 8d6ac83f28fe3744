"""The analyst work queue and its history."""
