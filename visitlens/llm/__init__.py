"""Preparing text collections for language-model training: cleaning, deduplication, tokens."""
