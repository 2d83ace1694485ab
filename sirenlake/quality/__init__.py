"""Data quality audits for the feeds, archives and stored tables."""
