"""Text corpus preparation for model training: extraction, filtering, deduplication, tokenisation and packing."""
