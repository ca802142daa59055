"""Streaming data quality monitoring for sales and branch office uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusbook.functions.conditions import is_null_or_not_in
from bonusbook.functions.money import MONEY_TYPE, total
from bonusbook.incremental.batch_log import BatchLog
from bonusbook.incremental.employee_log import StaticTable
from bonusbook.operators.pairing import with_master_rows
from bonusbook.plans.combine import explode_matches
from bonusbook.plans.staging import cached
from bonusbook.rules import MONTHS
from bonusbook.sources import uploads
from bonusbook.sources.datasets import EMPLOYEES, SALES
from bonusbook.sources.inputs import get_key_distribution
from bonusbook.streaming.base import StreamingJob

_ALERTS_SCHEMA = (
    f"sale_id bigint, rule string, emp_id string, month string, sales {MONEY_TYPE}"
)
_DAILY_COUNTS_SCHEMA = (
    "submitted_on date, n_rows bigint, missing_amounts bigint, negative_amounts bigint, "
    f"invalid_months bigint, valid_sales {MONEY_TYPE}"
)
_READABLE_LINES_SCHEMA = (
    "file_id bigint, line_no bigint, dataset string, emp_id string, name string, region string, "
    f"role string, month string, amount {MONEY_TYPE}"
)
_REJECTED_LINES_SCHEMA = (
    "file_id bigint, line_no bigint, dataset string, status string, line string"
)
_LOAD_LOG_SCHEMA = (
    "file_id bigint, dataset string, file_name string, ok_lines bigint, bad_header_lines bigint, "
    f"extra_field_lines bigint, bad_amount_lines bigint, total_amount {MONEY_TYPE}"
)


class QualityAlerts(StreamingJob):
    """Appends an alert for each validation rule that an incoming sale fails."""

    def __init__(self, folder: str, employees: DataFrame) -> None:
        super().__init__(folder)
        self._alerts = BatchLog(
            employees.sparkSession, f"{folder}/alerts", _ALERTS_SCHEMA
        )
        self._employees = StaticTable(
            folder, EMPLOYEES, get_key_distribution(EMPLOYEES, employees)
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        failure_conditions = {
            "missing_amount": F.col("sales").isNull(),
            "negative_amount": F.col("sales") < 0,
            "invalid_month": is_null_or_not_in("month", MONTHS),
            "unknown_employee": F.col("master_rows") == 0,
        }
        sales = with_master_rows(
            rows, self._employees.matching(rows), [get_key_distribution(SALES, rows)]
        )
        self._alerts.append(
            batch_id, explode_matches(sales, failure_conditions, "rule")
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class DailyIngestionStats(StreamingJob):
    """Counts total and invalid sales by submission date.

    Each batch's counts are merged into the stored totals. The state is one row per day, so no
    watermark is needed to bound it, and late rows always count toward their submission date.
    """

    def __init__(self, folder: str, spark: SparkSession) -> None:
        super().__init__(folder)
        self._days = BatchLog(spark, f"{folder}/days", _DAILY_COUNTS_SCHEMA)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        if self._days.has(batch_id):
            return
        amount = F.col("sales")
        counts = {
            "n_rows": F.count("*"),
            "missing_amounts": F.count_if(amount.isNull()),
            "negative_amounts": F.count_if(amount < 0),
            "invalid_months": F.count_if(is_null_or_not_in("month", MONTHS)),
        }
        batch_stats = rows.groupBy(
            F.col("submitted_at").cast("date").alias("submitted_on")
        ).agg(
            *(count.alias(name) for name, count in counts.items()),
            total(F.when(amount >= 0, amount)).alias("valid_sales"),
        )
        daily_stats = (
            batch_stats.unionByName(self._days.read())
            .groupBy("submitted_on")
            .agg(
                *(F.sum(name).alias(name) for name in counts),
                total("valid_sales").alias("valid_sales"),
            )
        )
        self._days.restate(batch_id, daily_stats)

    def result(self) -> DataFrame:
        return self._days.read()


class UploadIngestion(StreamingJob):
    """Ingests the valid lines of incoming CSV files, quarantines the rest and logs each file."""

    def __init__(self, folder: str, spark: SparkSession) -> None:
        super().__init__(folder)
        self.lines = BatchLog(spark, f"{folder}/lines", _READABLE_LINES_SCHEMA)
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", _REJECTED_LINES_SCHEMA
        )
        self._load_log = BatchLog(spark, f"{folder}/load_log", _LOAD_LOG_SCHEMA)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        with cached(uploads.parse_uploads(rows)) as lines:
            self.lines.append(batch_id, uploads.readable_lines(lines))
            self.quarantine.append(batch_id, uploads.rejected_lines(lines))
            self._load_log.append(batch_id, uploads.load_log(rows, lines))

    def result(self) -> DataFrame:
        return uploads.with_is_current(self._load_log.read())
