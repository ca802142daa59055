"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from contextlib import AbstractContextManager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

from bonusbook.incremental.batch_log import BatchLog


class SimulatedStop(Exception):
    """Raised to simulate a failure partway through a job."""


def fail_before_write(log_name: str, batch: int) -> AbstractContextManager:
    """Patch ``BatchLog`` to raise ``SimulatedStop`` before writing ``batch`` to the named log."""
    original_writer = BatchLog._writer

    def failing_writer(
        batch_log: BatchLog, part: str, df: DataFrame
    ) -> DataFrameWriter:
        if batch_log.folder.endswith(f"/{log_name}") and part.endswith(f"-{batch:08d}"):
            raise SimulatedStop
        return original_writer(batch_log, part, df)

    return mock.patch.object(BatchLog, "_writer", failing_writer)
