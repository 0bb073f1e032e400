"""Preparation of language-model training text: filters, deduplication, masking, tokenising."""
