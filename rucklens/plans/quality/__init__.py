"""Data quality audits of the stored tables."""
