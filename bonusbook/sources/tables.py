"""Parquet table I/O. Raw tables are read with an explicit schema, in batch or streaming mode."""

from pyspark.sql import DataFrame, SparkSession

from bonusbook.functions.money import MONEY_TYPE, RATE_TYPE
from bonusbook.settings import STREAM_BATCH_BYTES
from bonusbook.sources import filesystem

SCHEMAS = {
    "employees": "emp_row bigint, emp_id string, name string, region string, role string",
    "sales_actuals": (
        f"sale_id bigint, emp_id string, month string, sales {MONEY_TYPE}, submitted_at timestamp_ntz"
    ),
    "sales_targets": f"target_id bigint, emp_id string, month string, target {MONEY_TYPE}",
    "csv_uploads": (
        "file_id bigint, dataset string, file_name string, received_at timestamp_ntz, "
        "content string"
    ),
    "sales_corrections": (
        "correction_id bigint, sale_id bigint, change_type string, emp_id string, month string, "
        f"sales {MONEY_TYPE}, issued_at timestamp_ntz"
    ),
    "employee_changes": (
        "change_id bigint, emp_id string, change_type string, name string, region string, "
        "role string, effective_at timestamp_ntz"
    ),
    "sale_audits": (
        "audit_id bigint, sale_id bigint, audited_at timestamp_ntz, is_error boolean, note string"
    ),
    "bonus_plans": (
        f"plan_id bigint, plan_name string, base_pct {RATE_TYPE}, above_pct {RATE_TYPE}, "
        f"threshold_pct {RATE_TYPE}"
    ),
    "lineitem": "l_suppkey bigint, l_extendedprice double, l_shipdate timestamp_ntz",
}

# By default, Spark ignores late files whose timestamp is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a file stream, splitting any backlog into size-limited micro-batches."""
    path = table_path(data_dir, table)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = table_path(data_dir, "{" + table + "}")
    options = {
        "maxBytesPerTrigger": STREAM_BATCH_BYTES.of(spark),
        "maxFileAge": _MAX_FILE_AGE,
    }
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)


def store_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a job's result as Parquet, overwriting any previous output, and read it back."""
    writer = rows.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.select(rows.columns) if partition_by else stored
