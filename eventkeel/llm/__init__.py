"""Preparing text and vectors for language-model training: filtering, deduplication, mixing, encoding."""
