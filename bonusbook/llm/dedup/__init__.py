"""Detect near-duplicate documents and repeated passages in a corpus."""
