"""Employee, sales and target inputs for a pipeline run."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bonusbook.functions.conditions import all_not_null
from bonusbook.plans.combine import union_all
from bonusbook.plans.skew import KeyDistribution
from bonusbook.rules import MONTHS
from bonusbook.sources import csv_files, filesystem
from bonusbook.sources.datasets import DATASETS, EMPLOYEES, SALES, TARGETS, Dataset
from bonusbook.sources.tables import read_table, table_path


@dataclass(frozen=True, eq=False)
class Inputs:
    """The three raw inputs, each with its row id and business columns.

    Hot key detection runs at most once per input and is reused across joins. Null keys only
    matter for sales, since every join drops target and employee rows with a null key.
    ``unreadable`` holds the quarantined lines of CSV inputs, as returned in ``ParsedCsv``.
    """

    employees: DataFrame
    sales: DataFrame
    targets: DataFrame
    unreadable: DataFrame | None = None

    def __iter__(self) -> Iterator[tuple[Dataset, DataFrame]]:
        return zip(DATASETS, (self.employees, self.sales, self.targets), strict=True)

    @cached_property
    def employee_load(self) -> KeyDistribution:
        """Key distribution for detecting hot employee ids. Each row joins to a year of sales."""
        keyed_employees = self.employees.filter(all_not_null(*EMPLOYEES.key))
        return KeyDistribution(
            keyed_employees, EMPLOYEES.key, [EMPLOYEES.row_id], fan_out=len(MONTHS)
        )

    @cached_property
    def sales_load(self) -> KeyDistribution:
        """Key distribution for detecting hot (id, month) keys in sales, such as a house account."""
        return get_key_distribution(SALES, self.sales)

    @cached_property
    def target_load(self) -> KeyDistribution:
        """Key distribution for detecting hot (id, month) keys in targets."""
        return get_key_distribution(
            TARGETS, self.targets.filter(all_not_null(*TARGETS.key))
        )

    @property
    def ledger_loads(self) -> tuple[KeyDistribution, KeyDistribution]:
        """Key distributions that can skew the ledger. Sales cannot, as one per month is kept."""
        return self.target_load, self.employee_load


def get_key_distribution(dataset: Dataset, df: DataFrame) -> KeyDistribution:
    """Return the distribution of a dataset's rows over its key."""
    return KeyDistribution(df, dataset.key, [dataset.row_id])


def _read(
    spark: SparkSession, folder: str, dataset: Dataset
) -> tuple[DataFrame, DataFrame | None]:
    has_table = filesystem.exists(spark, table_path(folder, dataset.table))
    if not has_table and filesystem.exists(spark, csv_files.csv_path(folder, dataset)):
        return csv_files.read_csv(spark, folder, dataset)
    return read_table(spark, folder, dataset.table), None


def read_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read one input from its Parquet table, falling back to a CSV file with a header."""
    return _read(spark, data_dir, dataset)[0]


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read all three inputs from a directory of Parquet tables or CSV files with headers."""
    tables, quarantined = zip(
        *(_read(spark, data_dir, dataset) for dataset in DATASETS), strict=True
    )
    unreadable = [lines for lines in quarantined if lines is not None]
    return Inputs(*tables, union_all(unreadable) if unreadable else None)
