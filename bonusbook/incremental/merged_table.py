"""A merge-on-read table with one row per key, updated from a change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bonusbook.incremental.batch_log import BatchLog
from bonusbook.operators.changes import ChangeFeed
from bonusbook.plans.concurrency import run_concurrently
from bonusbook.plans.joins import prefilter_by_batch_keys
from bonusbook.sources.tables import SCHEMAS


class MergeOnReadTable:
    """A base snapshot plus a log of the changes accepted since that snapshot.

    A merge writes only changes that supersede the stored ones, so its cost scales with the feed
    rather than the table. Deletes are kept as tombstones, so a late-arriving older change cannot
    restore a deleted row. Snapshot n includes all merges with a batch ID below n.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: ChangeFeed) -> None:
        change_ddl = SCHEMAS[feed.table]
        change_schema = StructType.fromDDL(change_ddl)
        snapshot_schema = StructType(
            [change_schema[name] for name in (feed.key, *feed.values, feed.change_id)]
        )
        self._feed = feed
        self._copies = BatchLog(spark, f"{folder}/rows", snapshot_schema.toDDL())
        self._changes = BatchLog(spark, f"{folder}/changes", change_ddl)
        self._quarantine = BatchLog(spark, f"{folder}/quarantine", change_ddl)

    def create_if_absent(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot if none exists."""
        if not self._copies.has(0):
            null_change_id = F.lit(None).cast("bigint")
            self._copies.restate(0, df.withColumn(self._feed.change_id, null_change_id))

    def merge(self, changes_df: DataFrame) -> None:
        """Idempotently merge a batch of changes and quarantine the invalid ones."""
        existing_df = prefilter_by_batch_keys(
            self._changes.read(), changes_df, [self._feed.key]
        )
        latest_df = self._feed.latest(changes_df.unionByName(existing_df))
        invalid_df = changes_df.filter(~self._feed.is_usable()).distinct()
        run_concurrently(
            changes_df.sparkSession,
            partial(self._append_unseen, self._changes, latest_df, existing_df),
            partial(
                self._append_unseen, self._quarantine, invalid_df, self.quarantined()
            ),
        )

    def rows(self) -> DataFrame:
        """Return the current rows, each with its latest change ID (null if never changed)."""
        latest_df = self._feed.latest(
            self._changes.read_since(self._copies.last_batch())
        )
        return self._feed.applied_to(self._copies.read(), latest_df)

    def quarantined(self) -> DataFrame:
        """Return the changes that could not be applied."""
        return self._quarantine.read()

    def compact(self) -> None:
        """Write a new snapshot so that reads need no join until the next merge."""
        self._copies.restate(self._changes.last_batch() + 1, self.rows())

    def _append_unseen(
        self, log: BatchLog, changes_df: DataFrame, existing_df: DataFrame
    ) -> None:
        log.append(
            log.last_batch() + 1,
            changes_df.join(existing_df, self._feed.change_id, "left_anti"),
        )
