"""Utilities for keeping joins, rankings and staged results distributed across the cluster."""
