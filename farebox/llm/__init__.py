"""Preparing text for language models: deduplication, filtering, redaction, packing, archives."""
