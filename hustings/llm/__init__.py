"""Text corpus preparation for language model training: filtering, deduplication, source mixing and tokenisation."""
