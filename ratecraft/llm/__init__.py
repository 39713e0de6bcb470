"""Preparing text for language-model training: filtering, deduplication, encoding, archives."""
