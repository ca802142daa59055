"""Change data capture (CDC): full-row upserts and deletes, applying the latest change per key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import MONEY_TYPE, total
from bonusbook.operators.cleaning import valid_amounts
from bonusbook.operators.pairing import join_employees, join_targets
from bonusbook.operators.pricing import with_bonus
from bonusbook.plans.combine import union_all
from bonusbook.rules import Rules
from bonusbook.sources.datasets import EMPLOYEE_MONTH
from bonusbook.sources.inputs import Inputs

UPSERT = "UPSERT"
DELETE = "DELETE"


@dataclass(frozen=True)
class ChangeFeed:
    """The schema of a change feed.

    Attributes:
        table: the raw source table.
        key: the key column identifying the row to change.
        change_id: the sequence column, used to break timestamp ties.
        changed_at: the effective timestamp column.
        values: the value columns of the new row.
    """

    table: str
    key: str
    change_id: str
    changed_at: str
    values: tuple[str, ...]

    def is_usable(self) -> Column:
        """Check that a change has a key, a timestamp and a known type. Never evaluates to null."""
        is_known_type = F.col("change_type").isin(UPSERT, DELETE).eqNullSafe(True)
        return is_known_type & all_not_null(self.key, self.changed_at)

    def latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest usable change per key, regardless of duplicate or late delivery."""
        latest_change = F.max(
            F.struct(self.changed_at, self.change_id, "change_type", *self.values)
        )
        latest_changes = (
            changes.filter(self.is_usable())
            .groupBy(self.key)
            .agg(latest_change.alias("newest"))
        )
        return latest_changes.select(self.key, "newest.*")

    def upserts(self, latest_changes: DataFrame) -> DataFrame:
        """Return the rows inserted or updated by the :meth:`latest` changes."""
        upsert_rows = latest_changes.filter(F.col("change_type") == UPSERT)
        return upsert_rows.select(self.key, *self.values, self.change_id)

    def applied_to(self, snapshot: DataFrame, latest_changes: DataFrame) -> DataFrame:
        """Apply the :meth:`latest` changes to ``snapshot``, which must be unique by key."""
        return union_all(
            [
                snapshot.join(latest_changes, self.key, "left_anti"),
                self.upserts(latest_changes),
            ]
        )


SALES_CORRECTIONS = ChangeFeed(
    "sales_corrections",
    "sale_id",
    "correction_id",
    "issued_at",
    (*EMPLOYEE_MONTH, "sales"),
)
EMPLOYEE_CHANGES = ChangeFeed(
    "employee_changes",
    "emp_id",
    "change_id",
    "effective_at",
    ("name", "region", "role"),
)


def true_up(inputs: Inputs, corrections: DataFrame, rules: Rules) -> DataFrame:
    """Compute the back pay or clawback per employee and month caused by the corrections.

    A single aggregation finds each month's first amount before and after the corrections. Payouts
    are computed only for months where the amount changed.
    """
    latest_corrections = SALES_CORRECTIONS.latest(corrections)
    original_sales = inputs.sales.join(
        latest_corrections.select("sale_id", "correction_id"), "sale_id", "left"
    )
    versions = union_all(
        [
            original_sales.withColumns(
                {
                    "old_id": F.col("sale_id"),
                    "new_id": F.when(F.col("correction_id").isNull(), F.col("sale_id")),
                }
            ),
            SALES_CORRECTIONS.upserts(latest_corrections).withColumn(
                "new_id", F.col("sale_id")
            ),
        ]
    )
    changed_sales = (
        versions.groupBy(*EMPLOYEE_MONTH)
        .agg(
            F.min_by("sales", "old_id").alias("old"),
            F.min_by("sales", "new_id").alias("new"),
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .unpivot(list(EMPLOYEE_MONTH), ["old", "new"], "version", "sales")
    )
    sales_with_bonus = with_bonus(
        join_targets(valid_amounts(changed_sales), inputs), rules
    )
    entries = join_employees(sales_with_bonus, inputs, [inputs.target_load])
    payouts = entries.groupBy(*EMPLOYEE_MONTH).agg(
        *(
            total(F.when(F.col("version") == version, F.col("payout"))).alias(
                f"{version}_payout"
            )
            for version in ("old", "new")
        )
    )
    adjustment = (F.col("new_payout") - F.col("old_payout")).cast(MONEY_TYPE)
    return payouts.withColumn("adjustment", adjustment).filter(F.col("adjustment") != 0)
