"""Data sources and sinks: tables, extracts, landed files, uploads, mock feeds and the store."""
