"""CSV import and export, and test data generation."""

from pyspark.sql import DataFrame, SparkSession

from bonusbook.jobs import branch_payouts, exports
from bonusbook.operators import synthetic
from bonusbook.plans.combine import union_all
from bonusbook.plans.staging import new_staging_path
from bonusbook.rules import DEFAULT_RULES, Rules
from bonusbook.sources import filesystem, uploads
from bonusbook.sources.csv_files import parse_lines
from bonusbook.sources.datasets import DATASETS, EMPLOYEES, SALES
from bonusbook.sources.inputs import read_dataset, read_inputs
from bonusbook.sources.tables import read_table


def _csv_folder(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    output_path = output_dir or new_staging_path(spark, "csv")
    if filesystem.qualify_path(spark, output_path) == filesystem.qualify_path(
        spark, data_dir
    ):
        raise ValueError(
            f"Writing CSV files to {output_path} could replace the inputs."
        )
    return output_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV files into typed rows and flag malformed lines."""
    parsed_df = uploads.parse_uploads(read_table(spark, data_dir, "csv_uploads"))
    return parsed_df.select(*uploads.LINE_COLUMNS)


def csv_payout_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute payouts from branch office uploads and return annual totals per employee."""
    uploads_df = read_table(spark, data_dir, "csv_uploads")
    return branch_payouts.run_branch_payouts(
        uploads_df, rules, output_dir or new_staging_path(spark, "branches")
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three inputs as CSV with headers and return the rows read back."""
    output_path = _csv_folder(spark, data_dir, output_dir)
    exports.export_inputs(read_inputs(spark, data_dir), output_path)
    return union_all(
        dataset.in_common_layout(parse_lines(spark, output_path, dataset))
        for dataset in DATASETS
    )


def generate_inputs(
    spark: SparkSession,
    output_dir: str,
    employee_count: int,
    seed: int = synthetic.DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a synthetic CSV dataset of the given size, with known defects, and return its sales."""
    return exports.write_test_set(spark, employee_count, output_dir, seed, rules)


def generate_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = synthetic.DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a synthetic CSV dataset sized to the real employee master and return its sales."""
    employee_count = read_dataset(spark, data_dir, EMPLOYEES).count()
    return generate_inputs(
        spark, _csv_folder(spark, data_dir, output_dir), employee_count, seed, rules
    )


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject known defects into the real sales to verify that data quality checks catch them."""
    return synthetic.plant_defects(
        SALES.own_columns(read_dataset(spark, data_dir, SALES))
    )
