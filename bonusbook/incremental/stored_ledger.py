"""A persisted payout ledger that ingests sales incrementally, including late-arriving ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import MONEY_TYPE
from bonusbook.incremental.batch_log import BatchLog
from bonusbook.incremental.employee_log import EmployeeLog, StaticTable
from bonusbook.operators.cleaning import first_row
from bonusbook.operators.pairing import join_employees, join_targets
from bonusbook.operators.pricing import payout_if_valid
from bonusbook.plans.combine import union_all
from bonusbook.plans.joins import skew_aware_join, bitmap_anti_join
from bonusbook.plans.staging import staged
from bonusbook.rules import Rules
from bonusbook.sources.datasets import EMPLOYEE_MONTH, EMPLOYEES, SALES, TARGETS
from bonusbook.sources.inputs import Inputs

_FIRST_SALES_SCHEMA = (
    "sale_id bigint, target_id bigint, emp_row bigint, emp_id string, region string, role string, "
    f"month string, sales {MONEY_TYPE}, target {MONEY_TYPE}, payout {MONEY_TYPE}, replaces bigint"
)
_MERGED_DAYS_SCHEMA = "day date, n_rows bigint, fingerprint bigint"


def _get_superseded_ids(first_sales_df: DataFrame) -> DataFrame:
    return first_sales_df.filter(all_not_null("replaces")).select(
        F.col("replaces").alias("sale_id")
    )


def _drop_superseded(first_sales_df: DataFrame) -> DataFrame:
    return bitmap_anti_join(
        first_sales_df.drop("replaces"),
        _get_superseded_ids(first_sales_df),
        ["sale_id"],
    )


class StoredLedger:
    """A ledger of all ingested sales, joined to the targets and employees in ``inputs``.

    The ``first_sales`` log holds entries for every sale that became the first for its employee and
    month. Unpaid sales are kept with a null payout because they still take precedence over later
    ones. A sale that supersedes a stored sale records that sale's ID in ``replaces``. A batch thus
    writes no more sales than it contains and shuffles only the stored rows matching its keys.
    """

    def __init__(self, folder: str, inputs: Inputs, rules: Rules) -> None:
        spark = inputs.targets.sparkSession
        path = f"{folder}/first_sales"
        self._inputs, self._rules = inputs, rules
        self._firsts = EmployeeLog(
            spark, path, _FIRST_SALES_SCHEMA, lambda _: inputs.ledger_loads
        )
        self._targets = StaticTable(folder, TARGETS, inputs.target_load)
        self._employees = StaticTable(folder, EMPLOYEES, inputs.employee_load)
        self._days = BatchLog(spark, f"{folder}/merged_days", _MERGED_DAYS_SCHEMA)

    def apply(self, batch_id: int, sales_df: DataFrame) -> None:
        """Merge raw sales as batch ``batch_id``, unless it is already committed."""
        if not self._firsts.has(batch_id):
            self._firsts.append(
                batch_id,
                self._new_entries(sales_df.filter(all_not_null(*EMPLOYEE_MONTH))),
            )

    def merge_unseen(self, sales_df: DataFrame) -> None:
        """Merge sales from new or changed submission dates as the next batch.

        Changes are detected by fingerprinting each day's sales, so unchanged input costs a scan
        and no writes. Fingerprints are committed last, which is safe because merging is idempotent.
        """
        submitted_at = (
            F.col("submitted_at") if "submitted_at" in sales_df.columns else F.lit(None)
        )
        dated_sales_df = sales_df.select(
            SALES.row_id, *SALES.columns, submitted_at.cast("date").alias("day")
        )
        fingerprint = F.bit_xor(F.xxhash64(SALES.row_id, *SALES.columns)).alias(
            "fingerprint"
        )
        incoming_days_df = dated_sales_df.groupBy("day").agg(
            F.count("*").alias("n_rows"), fingerprint
        )
        pending_days_df = staged(incoming_days_df.subtract(self._days.read()))
        if not pending_days_df.isEmpty():
            pending_sales_df = skew_aware_join(
                dated_sales_df, pending_days_df, ["day"], "left_semi", match_nulls=True
            )
            self.apply(self._firsts.last_batch() + 1, staged(pending_sales_df))
            self._days.append(self._days.last_batch() + 1, pending_days_df)

    def added_by(self, batch_id: int) -> DataFrame:
        """Return a batch's rows for sales that became the first for their employee and month."""
        return self._firsts.read_batch(batch_id)

    def entries(self) -> DataFrame:
        """Return the ledger entries as of the latest batch."""
        return _drop_superseded(self._firsts.read()).filter(all_not_null("payout"))

    def entries_of(self, df: DataFrame) -> DataFrame:
        """Return the :meth:`entries` for only the employees in ``df``."""
        first_sales_df = self._firsts.matching(df, ["emp_id"])
        paid_df = first_sales_df.drop("replaces").filter(all_not_null("payout"))
        return paid_df.join(
            _get_superseded_ids(first_sales_df).distinct(), "sale_id", "left_anti"
        )

    def compact(self) -> None:
        """Compact all committed batches into one snapshot, dropping superseded sales."""
        if (last_batch_id := self._firsts.last_batch()) >= 0:
            null_sale_id = F.lit(None).cast("bigint")
            current_df = _drop_superseded(self._firsts.read())
            self._firsts.restate(
                last_batch_id, current_df.withColumn("replaces", null_sale_id)
            )

    def _new_entries(self, sales_df: DataFrame) -> DataFrame:
        inputs = self._inputs
        first_sales_df = self._new_firsts(sales_df)
        targets_df = self._targets.matching(sales_df)
        employees_df = self._employees.matching(sales_df)
        with_targets_df = join_targets(
            first_sales_df, inputs, how="left", among=targets_df
        )
        joined_df = join_employees(
            with_targets_df, inputs, [inputs.target_load], among=employees_df
        )
        return joined_df.withColumn(
            "payout", F.when(all_not_null("target_id"), payout_if_valid(self._rules))
        )

    def _new_firsts(self, sales_df: DataFrame) -> DataFrame:
        """Return new first sales per employee and month, with any superseded ID in ``replaces``."""
        stored_df = self._firsts.matching(sales_df, EMPLOYEE_MONTH)
        stored_ids_df = stored_df.select(
            *EMPLOYEE_MONTH, F.col("sale_id").alias("held_id")
        )
        candidates_df = (
            union_all([SALES.own_columns(sales_df), stored_ids_df])
            .groupBy(*EMPLOYEE_MONTH)
            .agg(*first_row("sale_id", "sales"), F.min("held_id").alias("replaces"))
        )
        return candidates_df.filter(
            F.col("replaces").isNull() | (F.col("sale_id") < F.col("replaces"))
        )


def split_by_submission(sales_df: DataFrame, cutoffs: Sequence[str]) -> list[DataFrame]:
    """Split sales into a batch before each ascending cutoff, plus a final batch for the remainder.

    Sales without a ``submitted_at`` column, such as those from CSV files, form a single batch.
    """
    if "submitted_at" not in sales_df.columns:
        return [sales_df]
    batches, remaining_df = [], sales_df
    for cutoff in cutoffs:
        is_before_cutoff = F.col("submitted_at") < F.lit(cutoff).cast("timestamp_ntz")
        batches.append(remaining_df.filter(is_before_cutoff))
        remaining_df = remaining_df.filter(
            F.col("submitted_at").isNull() | ~is_before_cutoff
        )
    return [*batches, remaining_df]
