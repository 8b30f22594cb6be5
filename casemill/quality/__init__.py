"""Data quality: reports on transformed data, and audits of the feed, the landed files and the store."""
