"""Ingestion of the message log into typed transactions, with data quality audits."""
