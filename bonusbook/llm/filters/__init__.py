"""Per-document filters for quality, toxicity, secrets and benchmark contamination."""
