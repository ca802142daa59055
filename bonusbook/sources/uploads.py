"""Parsing of branch office CSV uploads. Each row of the uploads table holds an entire file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.csv_text import (
    BAD_AMOUNT,
    BAD_HEADER,
    EXTRA_FIELDS,
    OK,
    is_amount,
    null_if_missing,
    split_fields,
    split_lines,
    unquote,
)
from bonusbook.functions.money import MONEY_TYPE, total
from bonusbook.sources.datasets import DATASETS, TEXT_COLUMNS
from bonusbook.sources.inputs import Inputs

LINE_COLUMNS = ("file_id", "line_no", "dataset", "status", *TEXT_COLUMNS, "amount")

# Captures the first line, excluding the byte-order mark and line terminator.
_HEADER_PATTERN = r"\A\x{FEFF}?([^\n]*?)(?:\r?\n|\z)"
_STATUS_BY_COUNT_COLUMN = {
    "ok_lines": OK,
    "bad_header_lines": BAD_HEADER,
    "extra_field_lines": EXTRA_FIELDS,
    "bad_amount_lines": BAD_AMOUNT,
}


def _header_layout() -> Column:
    """Return the field count and column indexes of ``header``, or null if it is invalid."""
    header = F.col("header")

    def column_index(name: str) -> Column:
        return (F.array_position(header, name) - 1).cast("int")

    expected_columns = F.coalesce(
        *(
            F.when(F.col("dataset") == dataset.name, F.lit(sorted(dataset.columns)))
            for dataset in DATASETS
        )
    )
    layout = F.struct(
        F.size(header).alias("width"),
        *(column_index(name).alias(name) for name in TEXT_COLUMNS),
        F.greatest(
            *(column_index(dataset.amount) for dataset in DATASETS if dataset.amount)
        ).alias("amount"),
    )
    return F.when(F.sort_array(header) == expected_columns, layout)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each non-empty data line into ``LINE_COLUMNS``, keeping the raw ``line`` if rejected.

    Malformed lines and files never fail the read: they get a non-OK ``status`` and null values.
    """
    header = F.transform(
        split_fields(F.regexp_extract("content", _HEADER_PATTERN, 1)), unquote
    )
    files = uploads.withColumn("header", header).withColumn("layout", _header_layout())
    all_lines = F.posexplode(split_lines(F.col("content"))).alias("index", "line")
    lines = files.select("file_id", "dataset", "layout", all_lines).filter(
        (F.col("index") > 0) & (F.col("line") != "")
    )

    # A column missing from the dataset or a short line has an out-of-range index and yields null.
    columns = (*TEXT_COLUMNS, "amount")
    field_values = {
        name: unquote(F.get("fields", F.col("layout")[name])) for name in columns
    }
    status = (
        F.when(F.col("layout").isNull(), BAD_HEADER)
        .when(F.size("fields") > F.col("layout.width"), EXTRA_FIELDS)
        .when(~is_amount(F.col("amount")), BAD_AMOUNT)
        .otherwise(OK)
    )
    is_valid = F.col("status") == OK
    return (
        lines.withColumn("fields", split_fields(F.col("line")))
        .withColumns(field_values)
        .withColumns({name: null_if_missing(F.col(name)) for name in columns})
        .withColumn("status", status)
        .select(
            "file_id",
            (F.col("index") + 1).cast("bigint").alias("line_no"),
            "dataset",
            "status",
            *(F.when(is_valid, F.col(name)).alias(name) for name in TEXT_COLUMNS),
            F.when(is_valid, F.col("amount").try_cast(MONEY_TYPE)).alias("amount"),
            F.when(~is_valid, F.col("line")).alias("line"),
        )
    )


def readable_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed values of lines with an OK status."""
    return lines.filter(F.col("status") == OK).drop("status", "line")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw rejected lines, with the rejection reason in ``status``."""
    rejected = lines.filter(F.col("status") != OK)
    return rejected.select("file_id", "line_no", "dataset", "status", "line")


def lines_to_inputs(lines: DataFrame) -> Inputs:
    """Build ``Inputs`` from all offices' valid lines. File id and line number define row order."""
    valid_lines = readable_lines(lines).withColumn(
        "row_id", F.struct("file_id", "line_no")
    )
    return Inputs(*(dataset.from_common_layout(valid_lines) for dataset in DATASETS))


def with_is_current(files: DataFrame) -> DataFrame:
    """Add ``is_current``, which flags the latest file for each name, even if it is malformed."""
    latest = files.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
    current_flags = latest.select("file_id", F.lit(True).alias("is_current"))
    return files.join(current_flags, "file_id", "left").fillna(False, "is_current")


def load_log(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's line counts by status and total amount. Empty files get zeros."""
    files = uploads.select("file_id", "dataset", "file_name")
    status = F.col("status")
    counts = (
        F.count_if(status == code).alias(name)
        for name, code in _STATUS_BY_COUNT_COLUMN.items()
    )
    file_stats = lines.groupBy("file_id").agg(
        *counts, total("amount").alias("total_amount")
    )
    return files.join(file_stats, "file_id", "left").fillna(
        0, [*_STATUS_BY_COUNT_COLUMN, "total_amount"]
    )
