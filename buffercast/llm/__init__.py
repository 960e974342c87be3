"""Training-data operators: near-duplicates, tokens, quality, privacy, chat and packing."""
