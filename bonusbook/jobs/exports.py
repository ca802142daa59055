"""Export real or synthetic inputs as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bonusbook.operators import synthetic
from bonusbook.plans.concurrency import run_concurrently
from bonusbook.rules import Rules
from bonusbook.sources.csv_files import write_csv
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS
from bonusbook.sources.inputs import Inputs


def export_inputs(inputs: Inputs, folder: str) -> None:
    """Write the three inputs as CSV with headers, in the layout ``read_inputs`` expects."""
    write_tasks = (partial(write_csv, df, folder, dataset) for dataset, df in inputs)
    run_concurrently(inputs.sales.sparkSession, *write_tasks)


def write_test_set(
    spark: SparkSession, employee_count: int, folder: str, seed: int, rules: Rules
) -> DataFrame:
    """Write test data with known defects and return its sales with employee and target columns."""
    employees = synthetic.employees(
        spark, max(employee_count, synthetic.MIN_EMPLOYEES), seed, rules
    )
    employee_months = synthetic.employee_months(employees, seed, rules)
    sales = synthetic.plant_defects(employee_months)
    export_inputs(
        Inputs(employees=employees, sales=sales, targets=employee_months), folder
    )
    return sales.select("sale_id", *EMPLOYEE_COLUMNS, "month", "sales", "target")
