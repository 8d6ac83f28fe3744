"""Feedback jobs based on the fraud outcomes of served payments."""
