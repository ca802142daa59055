"""Batch jobs that write their results. Rerunning a job overwrites its previous output."""
