"""Read and write UTF-8 CSV files with a header row and RFC 4180 quote escaping."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bonusbook.functions import csv_text
from bonusbook.functions.money import MONEY_TYPE
from bonusbook.plans.ordering import file_split, with_row_number_by_slice
from bonusbook.plans.staging import staged
from bonusbook.sources import filesystem
from bonusbook.sources.datasets import Dataset

_log = logging.getLogger(__name__)

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
# Files with multiline records are not splittable, so cap the rows per exported file.
_ROWS_PER_FILE = 5_000_000
# Empty marker file for this module's exports, where strings such as NA are values, not nulls.
_EXPORT_MARKER = "_EXPORT"
# Spark stores the raw line in this column when its field count differs from the header's.
_CORRUPT_RECORD_COLUMN = "_misfit"


class ParsedCsv(NamedTuple):
    """A dataset's parsed ``rows`` and its malformed (``unreadable``) records.

    Malformed records use the common schema, plus the raw ``line`` and an error ``status``.
    """

    rows: DataFrame
    unreadable: DataFrame


def csv_path(folder: str, dataset: Dataset) -> str:
    """Return a dataset's CSV path, which may be a single file or a directory."""
    return f"{folder}/{dataset.name}.csv"


def write_csv(rows: DataFrame, folder: str, dataset: Dataset) -> None:
    """Export a dataset with row IDs, overwriting any earlier export. Nulls become empty fields."""
    path = csv_path(folder, dataset)
    dataset.own_columns(rows).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(path, mode="overwrite")
    filesystem.write_text(rows.sparkSession, f"{path}/{_EXPORT_MARKER}", "")


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    return (
        not spark.read.text(path)
        .filter(csv_text.ends_inside_quotes(F.col("value")))
        .isEmpty()
    )


def _line_status(dataset: Dataset, header: list[str]) -> Column:
    has_extra_fields = F.size(
        csv_text.split_fields(F.col(_CORRUPT_RECORD_COLUMN))
    ) > len(header)
    status = F.when(has_extra_fields, csv_text.EXTRA_FIELDS)
    if dataset.amount:
        status = status.when(
            ~csv_text.is_amount(F.col(dataset.amount)), csv_text.BAD_AMOUNT
        )
    if dataset.row_id in header:
        status = status.when(
            F.col(dataset.row_id).try_cast("bigint").isNull(), csv_text.BAD_ROW_ID
        )
    return status.otherwise(csv_text.OK)


def parse_lines(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Parse each record into typed values and a ``status``, keeping the raw ``line`` if not OK.

    Validation matches that of uploads: short records are padded with nulls, and strings such as
    ``NA`` are read as null, except in an export. Spark splits the files across tasks unless a name
    or an exported string contains a line break, in which case each file is read by a single task.
    """
    path = csv_path(folder, dataset)
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    if not set(dataset.columns) <= set(header):
        raise ValueError(
            f"{path} has the columns {header}, expected {list(dataset.columns)}."
        )
    is_export = filesystem.exists(spark, f"{path}/{_EXPORT_MARKER}")
    raw_df = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=(is_export or "name" in dataset.columns)
        and _has_multiline_records(spark, path),
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    ).csv(
        path,
        StructType(
            [
                StructField(name, StringType())
                for name in [*header, _CORRUPT_RECORD_COLUMN]
            ]
        ),
    )

    columns = [name for name in (dataset.row_id, *dataset.columns) if name in header]
    rebuilt_line = F.to_csv(
        F.struct("*").dropFields(_CORRUPT_RECORD_COLUMN), {"escape": '"'}
    )
    lines = raw_df.select(
        *(
            name if is_export else csv_text.null_if_missing(F.col(name)).alias(name)
            for name in columns
        ),
        _CORRUPT_RECORD_COLUMN,
        F.coalesce(_CORRUPT_RECORD_COLUMN, rebuilt_line).alias("line"),
        file_split().alias("split"),
    ).withColumn("status", _line_status(dataset, header))
    types = {dataset.row_id: "bigint", dataset.amount: MONEY_TYPE}
    return (
        lines.withColumns(
            {name: F.col(name).try_cast(types.get(name, "string")) for name in columns}
        )
        .withColumn("line", F.when(F.col("status") != csv_text.OK, F.col("line")))
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def read_csv(spark: SparkSession, folder: str, dataset: Dataset) -> ParsedCsv:
    """Parse and stage a dataset's files, separating malformed records without failing the read.

    If there is no row ID column, line order determines which of two sales comes first.
    """
    lines = parse_lines(spark, folder, dataset)
    if dataset.row_id in lines.columns:
        lines = staged(lines.drop("split"))
    else:
        lines = with_row_number_by_slice(lines, F.col("split"), dataset.row_id)
    is_valid = F.col("status") == csv_text.OK
    malformed_df = dataset.in_common_layout(lines.filter(~is_valid), "status", "line")
    if count := malformed_df.count():
        _log.warning(
            "%d lines of %s cannot be read and are set aside", count, dataset.name
        )
    null_amount = F.lit(None).cast(MONEY_TYPE)
    return ParsedCsv(
        dataset.own_columns(lines.filter(is_valid)),
        malformed_df.withColumn("amount", null_amount),
    )
