"""Preparation of training text: filtering, deduplication, redaction, tokenization and packing of documents."""
