"""Search and sort the table of annual totals per employee."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bonusbook.plans.ordering import Order, with_row_number, top_n
from bonusbook.sources.datasets import EMPLOYEE_COLUMNS


def search(employee_totals: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Return each row once per ``search_text`` found in its id, name, region or role.

    Matching is case-insensitive, has no wildcards, and an empty string matches every row.
    """
    lowercase_fields = F.array(*(F.lower(name) for name in EMPLOYEE_COLUMNS))
    distinct_terms = F.lit(list(dict.fromkeys(search_terms))).cast("array<string>")
    matched_terms = F.filter(
        distinct_terms,
        lambda term: F.exists("_lowered", lambda field: field.contains(F.lower(term))),
    )
    return employee_totals.withColumn("_lowered", lowercase_fields).select(
        F.explode(matched_terms).alias("search_text"), *employee_totals.columns
    )


def sort_order(
    employee_totals: DataFrame, column: str, *, ascending: bool = True
) -> Order:
    """Build the sort order for ``column``, breaking ties by descending payout, then id and name.

    Strings use Unicode collation, which compares base letters first, then accents and case.
    """
    if column not in employee_totals.columns:
        raise ValueError(
            f"column must be one of {employee_totals.columns}, got {column!r}"
        )
    sort_key = F.col(column)
    if isinstance(employee_totals.schema[column].dataType, StringType):
        sort_key = F.collate(sort_key, "UNICODE")
    return [
        sort_key.asc() if ascending else sort_key.desc(),
        F.desc("total_payout"),
        *EMPLOYEE_COLUMNS,
    ]


def with_sort_position(
    employee_totals: DataFrame,
    column: str,
    output_column: str,
    *,
    ascending: bool = True,
) -> DataFrame:
    """Add ``output_column`` with the 1-based row number in :func:`sort_order`, for pagination."""
    return with_row_number(
        employee_totals,
        sort_order(employee_totals, column, ascending=ascending),
        output_column,
    )


class BrowseRequest(NamedTuple):
    """A table query: search text, sort column, sort direction and optional row limit."""

    text: str = ""
    column: str = "total_payout"
    ascending: bool = False
    count: int = 0


def execute_request(employee_totals: DataFrame, request: BrowseRequest) -> DataFrame:
    """Return the matching rows with their sort ``position``. A ``count`` of 0 means no limit."""
    matches = search(employee_totals, [request.text]).drop("search_text")
    order = sort_order(matches, request.column, ascending=request.ascending)
    limit = request.count
    ranked = (
        top_n(matches, order, limit)
        if limit
        else with_row_number(matches, order, "position")
    )
    return ranked.select(F.col("position").cast("bigint"), *matches.columns)
