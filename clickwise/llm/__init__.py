"""Training-data operators: quality rules, deduplication, mixing, tokens, secrets, personal data and shards."""
