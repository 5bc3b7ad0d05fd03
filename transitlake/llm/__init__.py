"""Preparation of text corpora: language, toxicity, duplicates, leaks, personal data, tokens."""
