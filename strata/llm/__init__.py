"""Preparation of language-model training text: identify, format, encode, extract, scan and de-duplicate."""
