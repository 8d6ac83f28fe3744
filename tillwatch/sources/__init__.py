"""Input table readers, and storage for results and intermediate data."""
