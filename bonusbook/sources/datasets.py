"""Schemas and keys of the three input datasets, independent of storage format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.money import MONEY_TYPE, money_lit

EMPLOYEE_COLUMNS = ("emp_id", "name", "region", "role")
EMPLOYEE_MONTH = ("emp_id", "month")
TEXT_COLUMNS = (*EMPLOYEE_COLUMNS, "month")


@dataclass(frozen=True)
class Dataset:
    """The schema and constraints of one input dataset.

    Attributes:
        name: the name used in reports and CSV file names.
        table: the raw source table.
        row_id: the unique ID column that records insertion order; not a business column.
        columns: the business columns.
        key: the primary key columns, expected to be unique.
        required: the columns expected to be non-null.
        amount: the monetary column, if any.
    """

    name: str
    table: str
    row_id: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    amount: str | None = None

    @property
    def schema(self) -> str:
        """The DDL schema string for the row ID and business columns."""
        fields = (
            f"{name} {MONEY_TYPE if name == self.amount else 'string'}"
            for name in self.columns
        )
        return ", ".join([f"{self.row_id} bigint", *fields])

    def own_columns(self, df: DataFrame) -> DataFrame:
        """Select only the row ID and business columns."""
        return df.select(self.row_id, *self.columns)

    def in_common_layout(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Project ``df`` to the common schema used to union datasets, plus ``extra_columns``."""
        null_string = F.lit(None).cast("string")
        return df.select(
            F.lit(self.name).alias("dataset"),
            F.col(self.row_id).alias("row_id"),
            *(
                name if name in self.columns else null_string.alias(name)
                for name in TEXT_COLUMNS
            ),
            (F.col(self.amount) if self.amount else money_lit(None)).alias("amount"),
            *extra_columns,
        )

    def from_common_layout(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Filter ``df`` to this dataset and restore its schema, plus ``extra_columns``."""
        renames = {"row_id": self.row_id, "amount": self.amount or "amount"}
        dataset_df = df.filter(F.col("dataset") == self.name).withColumnsRenamed(
            renames
        )
        return dataset_df.select(self.row_id, *self.columns, *extra_columns)


EMPLOYEES = Dataset(
    name="employees",
    table="employees",
    row_id="emp_row",
    columns=EMPLOYEE_COLUMNS,
    key=("emp_id",),
    required=EMPLOYEE_COLUMNS,
)
SALES = Dataset(
    name="sales",
    table="sales_actuals",
    row_id="sale_id",
    columns=(*EMPLOYEE_MONTH, "sales"),
    key=EMPLOYEE_MONTH,
    required=EMPLOYEE_MONTH,
    amount="sales",
)
TARGETS = Dataset(
    name="targets",
    table="sales_targets",
    row_id="target_id",
    columns=(*EMPLOYEE_MONTH, "target"),
    key=EMPLOYEE_MONTH,
    required=(*EMPLOYEE_MONTH, "target"),
    amount="target",
)
DATASETS = (EMPLOYEES, SALES, TARGETS)
