"""Corpus storage formats: web archives, compressed token files and packed sequences."""
