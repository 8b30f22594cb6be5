"""Batch jobs that write data: the two ETL pipelines, incremental loads, merges and refreshes."""
