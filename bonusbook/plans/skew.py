"""Detection and salting of hot keys, which have too many rows for one task.

Classifying a key as hot affects only how its rows are partitioned, never the result.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bonusbook.plans.sizing import is_small, task_count
from bonusbook.settings import HOT_KEY_ROWS

_log = logging.getLogger(__name__)

_SAMPLED_ROWS_PER_HOT_KEY = 100
# Number of frequent keys to collect beyond the maximum possible number of hot keys.
_MAX_EXTRA_CANDIDATE_KEYS = 1_000
# A key is hot once its row count reaches this fraction of an average partition.
_SKEW_TOLERANCE = 0.25
# Salt buckets are hashed to partitions, so many small ones balance better than a few large ones.
_SALTS_AT_HOT_THRESHOLD = 32
_MAX_SALTS_PER_TASK = 16


class HeavyKey(NamedTuple):
    """A key that occurs more than once in a sample.

    Attributes:
        values: the values of the key prefix. An empty tuple represents the whole table.
        digest: the hash of those values.
        rows: the estimated row count.
        lowest_id: the minimum row ID among the key's sampled rows.
    """

    values: tuple
    digest: int
    rows: float
    lowest_id: Row


@dataclass(frozen=True, eq=False)
class KeyDistribution:
    """The distribution of a table's rows over its keys, sampled lazily on first use.

    Attributes:
        rows: the table.
        key: the join key columns. Every prefix is also treated as a key.
        row_id: the columns that uniquely identify a row within a key.
        fan_out: the typical number of output rows per input row, used to scale estimates.
    """

    rows: DataFrame
    key: Sequence[str]
    row_id: Sequence[str]
    fan_out: int = 1

    @property
    def sampled_share(self) -> float:
        """The sampling fraction."""
        return min(
            1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS.of(self.rows.sparkSession)
        )

    @cached_property
    def heavy_keys(self) -> list[HeavyKey]:
        """The most frequent keys, by descending row count. Small tables are not sampled.

        A hot key holds at least a fixed fraction of an average partition, so the partition count
        bounds the number of hot keys at each rollup level and the limit never drops one.
        """
        if is_small(self.rows, self.fan_out):
            return []
        fraction = self.sampled_share
        key_length = len(self.key)
        max_hot_keys = int(task_count(self.rows.sparkSession) / _SKEW_TOLERANCE)
        top_keys = (
            self.rows.select(*self.key, F.struct(*self.row_id).alias("_id"))
            .sample(fraction, seed=0)
            .rollup(*self.key)
            .agg(F.grouping_id(), F.count("*").alias("_count"), F.min("_id"))
            .filter(F.col("_count") > 1)
            # xxhash64 skips nulls, so a rolled-up row has the same hash as its key prefix.
            .withColumn("_digest", F.xxhash64(*self.key))
            .orderBy(F.desc("_count"))
            .take((max_hot_keys + _MAX_EXTRA_CANDIDATE_KEYS) * key_length)
        )
        weight = self.fan_out / fraction
        return [
            HeavyKey(
                tuple(values[: key_length - grouping_id.bit_count()]),
                digest,
                count * weight,
                min_id,
            )
            for *values, grouping_id, count, min_id, digest in top_keys
        ]

    @cached_property
    def hot_rows(self) -> float:
        """The row count threshold at which a key of this table is hot."""
        spark = self.rows.sparkSession
        total_rows = max((heavy_key.rows for heavy_key in self.heavy_keys), default=0)
        return max(
            HOT_KEY_ROWS.of(spark), _SKEW_TOLERANCE * total_rows / task_count(spark)
        )

    def hot_keys(
        self, columns: Sequence[str], *, nulls: bool = False
    ) -> list[HeavyKey]:
        """Return the hot keys for a key prefix. Set ``nulls`` to include keys containing nulls."""
        if tuple(columns) != tuple(self.key[: len(columns)]):
            raise ValueError(f"{columns} is not a leading part of {self.key}.")
        return [
            heavy_key
            for heavy_key in self.heavy_keys
            if len(heavy_key.values) == len(columns) and heavy_key.rows >= self.hot_rows
            if nulls or None not in heavy_key.values
        ]


@dataclass(frozen=True)
class Salt:
    """Splits the rows of each hot key into salt buckets. Falsy if there are no hot keys."""

    key: tuple[str, ...]
    row_id: tuple[str, ...]
    shares: dict[int, int]

    @classmethod
    def of(
        cls,
        key: Sequence[str],
        distributions: Sequence[KeyDistribution],
        *,
        nulls: bool = False,
    ) -> "Salt":
        """Build the salt for rows joined from the tables described by ``distributions``.

        Keys containing nulls are salted only if ``nulls`` is set, meaning their rows are shuffled.
        """
        bucket_counts: dict[int, int] = {}
        row_id: set[str] = set()
        for distribution in distributions:
            for hot_key in distribution.hot_keys(key, nulls=nulls):
                _log.info(
                    "Spreading the about %d rows of %s over many tasks",
                    hot_key.rows,
                    hot_key.values,
                )
                target_buckets = int(
                    _SALTS_AT_HOT_THRESHOLD * hot_key.rows / distribution.hot_rows
                )
                max_buckets = _MAX_SALTS_PER_TASK * task_count(
                    distribution.rows.sparkSession
                )
                bucket_counts[hot_key.digest] = max(
                    min(target_buckets, max_buckets),
                    bucket_counts.get(hot_key.digest, 1),
                )
                row_id.update(distribution.row_id)
        return cls(tuple(key), tuple(sorted(row_id)), bucket_counts)

    def __bool__(self) -> bool:
        return bool(self.shares)

    def is_hot(self) -> Column:
        """Return a non-null boolean column indicating whether a row's key is hot."""
        return F.expr(self._is_hot)

    def own_share(self) -> Column:
        """Return a row's salt bucket, derived from its ID so task retries are deterministic."""
        return F.expr(self.own_share_sql)

    def every_share(self) -> Column:
        """Explode a row into one copy per salt bucket of its key."""
        return F.expr(self.every_share_sql)

    @property
    def own_share_sql(self) -> str:
        """The SQL expression for :meth:`own_share`, for use in persistent views."""
        return f"pmod(hash({', '.join(self.row_id) or 0}), {self._share_count})"

    @property
    def every_share_sql(self) -> str:
        """The SQL expression for :meth:`every_share`."""
        return f"explode(sequence(0, {self._share_count} - 1))"

    @property
    def _digest(self) -> str:
        return f"xxhash64({', '.join(self.key)})"

    @property
    def _is_hot(self) -> str:
        hot_digests = ", ".join(f"{digest}L" for digest in self.shares)
        return f"{self._digest} IN ({hot_digests})" if hot_digests else "false"

    @property
    def _share_count(self) -> str:
        map_entries = ", ".join(
            f"{digest}L, {count}" for digest, count in self.shares.items()
        )
        return (
            f"if({self._is_hot}, map({map_entries})[{self._digest}], 1)"
            if map_entries
            else "1"
        )
