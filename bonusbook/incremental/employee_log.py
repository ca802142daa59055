"""Bucketed tables for looking up a batch's employees without shuffling unrelated rows."""

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.months import month_number
from bonusbook.incremental.batch_log import BatchLog
from bonusbook.plans.joins import is_worth_narrowing
from bonusbook.plans.sizing import is_small, task_count
from bonusbook.plans.skew import KeyDistribution, Salt
from bonusbook.rules import MONTHS
from bonusbook.settings import defaulted
from bonusbook.sources import filesystem
from bonusbook.sources.catalog import sql_literal
from bonusbook.sources.datasets import Dataset

_BUCKET_KEY = ("emp_id", "_share")
_AUTO_BUCKETED_SCAN_CONF = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


def _period(columns: Sequence[str]) -> Column:
    """Return the month number, or 0 if the month is invalid or not in ``columns``."""
    return F.zeroifnull(month_number()) if "month" in columns else F.lit(0)


@dataclass(frozen=True)
class EmployeeLog(BatchLog):
    """A batch log bucketed by ``emp_id`` and sorted by month within each bucket.

    Hot keys are salted to spread their rows across buckets. ``loads_of`` returns the key
    distributions used to detect hot keys in the rows being written. The bucket count is fixed to
    the number of shuffle tasks at the time the log is created.

    Spark stores bucketing metadata only in a catalog, so the log is registered as an external
    table. The table is recreated from the files whenever it is missing.
    """

    loads_of: Callable[[DataFrame], Sequence[KeyDistribution]]

    def matching(
        self, batch: DataFrame, key: Sequence[str], through: int | None = None
    ) -> DataFrame:
        """Return the rows for the batch's employees, also matching on month if it is in ``key``.

        All invalid months are treated as equal. Only the batch's keys are shuffled, and Parquet
        skips row groups for months that are not in the batch.
        """
        parts = self._parts(through)
        stored_df = self._read(parts)
        period = _period(key)
        month_mask = F.bit_or(F.call_function("shiftleft", F.lit(1), period)).alias(
            "_months"
        )
        batch_keys_df = (
            batch.filter(all_not_null(*key))
            .groupBy(F.col("emp_id").alias("_touched"))
            .agg(month_mask)
        )
        join_condition = (F.col("emp_id") == F.col("_touched")) & (
            F.bit_get("_months", period) == 1
        )
        if not parts or is_small(stored_df):
            return stored_df.join(batch_keys_df, join_condition, "left_semi")

        stored_df = self._bucketed(parts)
        if "month" in key:
            batch_month_mask = batch.agg(month_mask).first()[0] or 0
            periods = [
                number
                for number in range(len(MONTHS) + 1)
                if batch_month_mask >> number & 1
            ]
            stored_df = stored_df.filter(F.col("_period").isin(periods))
        salted_keys_df = batch_keys_df.withColumn(
            "_touched_share", self._stored_salt(parts).every_share()
        )
        join_condition &= F.col("_share") == F.col("_touched_share")
        return stored_df.join(
            salted_keys_df.hint("shuffle_hash"), join_condition, "left_semi"
        ).select(self._columns)

    def _bucket_count(self) -> int:
        path = f"{self.folder}/_layout/buckets"
        if self.last_batch() < 0:
            filesystem.write_text(self.spark, path, str(task_count(self.spark)))
        return int(filesystem.read_text(self.spark, path))

    def _stored_salt(self, parts: list[str]) -> Salt:
        """Build the salt for lookup keys, using each key's maximum salt count across ``parts``."""
        salt_counts: dict[int, int] = {}
        for part in parts:
            salt_json = filesystem.read_text(
                self.spark, f"{self.folder}/_layout/{part}"
            )
            for key_hash, count in json.loads(salt_json):
                salt_counts[key_hash] = max(count, salt_counts.get(key_hash, 1))
        return Salt(("_touched",), (), salt_counts)

    def _table_name(self, qualifier: str) -> str:
        table_key = f"{filesystem.qualify_path(self.spark, self.folder)} {qualifier}"
        return f"default.bonusbook_state_{hashlib.sha256(table_key.encode()).hexdigest()[:16]}"

    def _write(self, part: str, rows: DataFrame) -> None:
        salt_counts = Salt.of(["emp_id"], self.loads_of(rows)).shares
        salted_df = rows.select(
            *self._columns,
            Salt(("emp_id",), tuple(self._columns), salt_counts)
            .own_share()
            .alias("_share"),
            _period(self._columns).alias("_period"),
        )
        self._store(
            part, salted_df.repartition(self._bucket_count(), *_BUCKET_KEY), salt_counts
        )

    def _merge(self, compacted_part: str, parts: list[str]) -> None:
        """Compact ``parts`` with one task per bucket to avoid a shuffle."""
        with defaulted(self.spark, _AUTO_BUCKETED_SCAN_CONF, "false"):
            self._store(
                compacted_part,
                self._bucketed(parts).drop("part"),
                self._stored_salt(parts).shares,
            )

    def _store(self, part: str, rows: DataFrame, salt_counts: dict[int, int]) -> None:
        table = self._table_name(part)
        salt_json = json.dumps(list(salt_counts.items()))
        filesystem.write_text(self.spark, f"{self.folder}/_layout/{part}", salt_json)
        writer = self._writer(part, rows).bucketBy(self._bucket_count(), *_BUCKET_KEY)
        path = filesystem.qualify_path(self.spark, f"{self.folder}/{part}")
        writer.sortBy("_period").saveAsTable(table, path=path)
        # Dropping an external table leaves its data files in place.
        self.spark.sql(f"DROP TABLE {table}")

    def _bucketed(self, parts: list[str]) -> DataFrame:
        num_buckets = self._bucket_count()
        folder = filesystem.qualify_path(self.spark, self.folder)
        table = self._table_name(f"{num_buckets} {self.schema}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} "
            f"({self.schema}, _share int, _period int, part string) USING parquet "
            f"PARTITIONED BY (part) CLUSTERED BY ({', '.join(_BUCKET_KEY)}) INTO {num_buckets} BUCKETS "
            f"LOCATION {sql_literal(folder)}"
        )
        locations = {part: sql_literal(f"{folder}/{part}") for part in parts}
        partition_specs = (
            f"PARTITION (part = '{part}') LOCATION {locations[part]}" for part in parts
        )
        self.spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return self.spark.table(table).filter(F.col("part").isin(parts))


class StaticTable:
    """A lookup table that is static for a job, of which each batch needs only a small subset.

    It is lazily copied into an :class:`EmployeeLog` on the first batch much smaller than the table.
    """

    def __init__(
        self, folder: str, dataset: Dataset, distribution: KeyDistribution
    ) -> None:
        spark = distribution.rows.sparkSession
        path = f"{folder}/{dataset.name}"
        self._rows = dataset.own_columns(distribution.rows)
        self._key = dataset.key
        self._copy = EmployeeLog(spark, path, dataset.schema, lambda _: [distribution])

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return all rows whose key is in ``batch``, or a superset if the extra rows are cheap."""
        if is_small(self._rows) or not is_worth_narrowing(self._rows, batch):
            return self._rows
        self._copy.append(0, self._rows.filter(all_not_null(*self._key)))
        return self._copy.matching(batch, self._key)
