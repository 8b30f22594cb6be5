"""Warehouse views and reports, plus two reports computed directly from the feed."""
