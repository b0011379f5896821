"""Text preprocessing for LLM training: archiving, extraction, filtering, deduplication, tokenization and packing."""
