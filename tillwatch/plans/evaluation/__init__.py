"""Evaluation of candidate models on labelled history."""
