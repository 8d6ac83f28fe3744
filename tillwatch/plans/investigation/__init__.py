"""Behavioural pattern reports for fraud investigations."""
