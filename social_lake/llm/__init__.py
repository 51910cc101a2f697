"""Preparation of language-model training text: filters, de-duplication, search, packing and sharding."""
