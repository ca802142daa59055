"""Persisted tables that are updated incrementally by writing only each batch's changes."""
