"""Training-data preparation on Spark: duplicates, quality, leaks, secrets, tokens, shards, chats."""
