"""Streaming jobs for payout calculation, spike alerts and reconciliation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import all_not_null
from bonusbook.functions.money import MONEY_TYPE, sum_money
from bonusbook.incremental.batch_log import BatchLog
from bonusbook.incremental.employee_log import EmployeeLog, StaticTable
from bonusbook.incremental.stored_ledger import StoredLedger
from bonusbook.operators import views
from bonusbook.operators.cleaning import valid_amounts
from bonusbook.operators.scores import is_spike, period_changes, with_previous_payout
from bonusbook.plans.combine import union_all
from bonusbook.plans.skew import KeyDistribution
from bonusbook.plans.staging import staged
from bonusbook.rules import Rules
from bonusbook.sources.datasets import (
    EMPLOYEE_MONTH,
    EMPLOYEES,
    SALES,
    TARGETS,
    Dataset,
)
from bonusbook.sources.inputs import Inputs, get_key_distribution
from bonusbook.streaming.base import StreamingJob

_ALERT_CHANGES_SCHEMA = (
    "sale_id bigint, target_id bigint, emp_row bigint, emp_id string, month string, "
    f"payout {MONEY_TYPE}, prev_payout {MONEY_TYPE}, mom_change double, change bigint"
)
# Maps each monthly total to the view column that it sums.
_MONTH_TOTAL_COLUMNS = {
    "total_actual": "payout",
    "total_expected": "expected_payout",
    "total_variance": "variance",
}


class PayoutLedger(StreamingJob):
    """Incrementally updates a stored ledger, using the targets and employees from ``inputs``."""

    def __init__(self, folder: str, inputs: Inputs, rules: Rules) -> None:
        super().__init__(folder)
        self.ledger = StoredLedger(f"{folder}/ledger", inputs, rules)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.ledger.apply(batch_id, rows)

    def result(self) -> DataFrame:
        return self.ledger.entries()


def _net_alert_changes(changes: DataFrame) -> DataFrame:
    """Sum ``change`` per alert and drop alerts whose net change is zero."""
    alert_columns = [name for name in changes.columns if name != "change"]
    net_changes = changes.groupBy(*alert_columns).agg(F.sum("change").alias("change"))
    return net_changes.filter(F.col("change") != 0)


class SpikeAlerts(StreamingJob):
    """Maintains the open month-over-month spike alerts on top of a stored ledger.

    Each batch recomputes only the employees whose ledger entries changed. The changelog records
    ``change`` +1 when an alert is raised and -1 when it is retracted; an update emits both.
    """

    def __init__(self, folder: str, inputs: Inputs, rules: Rules) -> None:
        super().__init__(folder)
        self.ledger = StoredLedger(f"{folder}/ledger", inputs, rules)
        spark = inputs.targets.sparkSession
        path = f"{folder}/alerts"
        self.alert_log = EmployeeLog(
            spark, path, _ALERT_CHANGES_SCHEMA, lambda _: inputs.ledger_loads
        )
        self._inputs, self._rules = inputs, rules

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.ledger.apply(batch_id, rows)
        if self.alert_log.has(batch_id):
            return
        added = self.ledger.added_by(batch_id)
        history = with_previous_payout(self.ledger.entries_of(added), self._inputs)
        current_alerts = period_changes(
            history.filter(is_spike(self._rules))
        ).withColumn("change", F.lit(1))
        logged_changes = self.alert_log.matching(added, ["emp_id"])
        retractions = logged_changes.withColumn("change", -F.col("change"))
        self.alert_log.append(
            batch_id, _net_alert_changes(current_alerts.unionByName(retractions))
        )

    def result(self) -> DataFrame:
        return _net_alert_changes(self.alert_log.read()).drop("change")


def _get_key_distributions(dataset: Dataset, rows: DataFrame) -> list[KeyDistribution]:
    return [get_key_distribution(dataset, rows)]


class MonthlyReconciliation(StreamingJob):
    """Incrementally updates the reconciliation view's monthly totals as sales and targets arrive.

    A target can arrive arbitrarily long after its sale. A stream-stream join would keep both tables
    in executor state indefinitely, with all rows of a hot key in one partition. Instead, incoming
    rows are stored in buckets, and each batch adds only the joined pairs that include a new row.
    """

    def __init__(self, folder: str, employees: DataFrame, rules: Rules) -> None:
        super().__init__(folder)
        spark = employees.sparkSession
        totals_schema = ", ".join(
            f"{name} {MONEY_TYPE}" for name in _MONTH_TOTAL_COLUMNS
        )
        self._sales, self._targets = (
            EmployeeLog(
                spark,
                f"{folder}/{dataset.name}",
                dataset.schema,
                partial(_get_key_distributions, dataset),
            )
            for dataset in (SALES, TARGETS)
        )
        self._months = BatchLog(
            spark, f"{folder}/months", f"month string, n_rows bigint, {totals_schema}"
        )
        self._employees = StaticTable(
            folder, EMPLOYEES, get_key_distribution(EMPLOYEES, employees)
        )
        self._rules = rules

    @staticmethod
    def arrivals(sales: DataFrame, targets: DataFrame) -> DataFrame:
        """Union the sales and target streams into this job's single input stream."""
        return SALES.in_common_layout(sales).unionByName(
            TARGETS.in_common_layout(targets)
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        if self._months.has(batch_id):
            return
        keyed_rows = rows.filter(all_not_null(*EMPLOYEE_MONTH))
        self._sales.append(
            batch_id, valid_amounts(SALES.from_common_layout(keyed_rows))
        )
        self._targets.append(batch_id, TARGETS.from_common_layout(keyed_rows))
        new_sales = self._sales.read_batch(batch_id)
        new_targets = self._targets.read_batch(batch_id)
        old_sales = staged(
            self._sales.matching(new_targets, EMPLOYEE_MONTH, through=batch_id - 1)
        )
        old_targets = staged(
            self._targets.matching(new_sales, EMPLOYEE_MONTH, through=batch_id - 1)
        )
        employees = self._employees.matching(keyed_rows)
        sales_delta = self._pairs(
            Inputs(employees, new_sales, old_targets.unionByName(new_targets))
        )
        targets_delta = self._pairs(Inputs(employees, old_sales, new_targets))
        monthly_totals = (
            union_all([self._months.read(), sales_delta, targets_delta])
            .groupBy("month")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                *(sum_money(name).alias(name) for name in _MONTH_TOTAL_COLUMNS),
            )
        )
        self._months.restate(batch_id, monthly_totals)

    def result(self) -> DataFrame:
        return self._months.read()

    def _pairs(self, inputs: Inputs) -> DataFrame:
        """Join sales to targets and return each pair's contribution to the monthly totals."""
        rows = views.view_rows(inputs, self._rules)
        amounts = (
            F.col(column).alias(name) for name, column in _MONTH_TOTAL_COLUMNS.items()
        )
        return rows.select("month", F.lit(1).alias("n_rows"), *amounts)
