"""Brute-force reference implementations for queries that have no reference SQL."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from decimal import ROUND_HALF_EVEN, Decimal
from typing import NamedTuple

import pyarrow.parquet as pq

from bonusbook.rules import MONTHS
from tests.support.tables import Tables

HEADERS = {
    "employees": ["emp_id", "name", "region", "role"],
    "sales": ["emp_id", "month", "sales"],
    "targets": ["emp_id", "month", "target"],
}
MISSING = {"", "NA", "N/A", "n/a", "#N/A", "<NA>", "NaN", "nan", "NULL", "null", "None"}


class LedgerEntry(NamedTuple):
    sale_id: int
    target_id: int
    emp_row: int | None
    emp_id: str
    name: str | None
    region: str | None
    role: str | None
    month: str
    sales: Decimal
    target: Decimal | None
    payout: Decimal


class Line(NamedTuple):
    file_id: int
    line_no: int
    dataset: str
    status: str
    emp_id: str | None = None
    name: str | None = None
    region: str | None = None
    role: str | None = None
    month: str | None = None
    amount: Decimal | None = None


class Month(NamedTuple):
    sale_id: int | None
    sales: Decimal | None
    target: Decimal | None

    @property
    def has_target(self) -> bool:
        return self.target is not None and self.target > 0

    @property
    def is_usable(self) -> bool:
        return self.has_target and self.sales is not None and self.sales >= 0


def read_tables(data_dir: str) -> Tables:
    """Read the employee, sales and target tables as lists of tuples."""

    def read_rows(table: str) -> list[tuple]:
        records = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        return [tuple(record.values()) for record in records]

    return {
        table: read_rows(table)
        for table in ("employees", "sales_actuals", "sales_targets")
    }


def group_by_key(rows: Sequence, key_fn) -> dict:
    """Group rows into lists keyed by ``key_fn(row)``."""
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return dict(groups)


def _firsts(rows: Sequence[tuple]) -> dict[tuple, tuple]:
    return {
        key: min(group)
        for key, group in group_by_key(rows, lambda row: row[1:3]).items()
    }


def ledger(tables: Tables) -> list[LedgerEntry]:
    """Compute payouts for the first sale per employee and month, skipping invalid sales.

    Each sale is inner-joined to its targets and left-joined to its employee rows.
    """
    targets = group_by_key(tables["sales_targets"], lambda row: row[1:3])
    employees = group_by_key(tables["employees"], lambda row: row[1])
    entries = []
    for sale_id, emp_id, month, sales, *_ in _firsts(tables["sales_actuals"]).values():
        if None in (emp_id, month, sales) or sales < 0:
            continue
        for target_id, _, _, target in targets.get((emp_id, month), []):
            pct = 10 if target is not None and sales > target else 5
            payout = (sales * pct / 100).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
            for emp_row, _, *attributes in employees.get(emp_id, [[None] * 5]):
                ids = (sale_id, target_id, emp_row, emp_id)
                entries.append(
                    LedgerEntry(*ids, *attributes, month, sales, target, payout)
                )
    return entries


def build_employee_years(tables: Tables) -> dict[str, list[Month]]:
    """Return each employee's first sale and first target for each of the twelve months."""
    sales = _firsts(tables["sales_actuals"])
    targets = _firsts(tables["sales_targets"])
    null_row = [None] * 4

    def build_month(key: tuple) -> Month:
        sale = sales.get(key, null_row)
        return Month(sale[0], sale[3], targets.get(key, null_row)[3])

    ids = {emp_id for emp_id, _ in [*sales, *targets]} - {None}
    return {
        emp_id: [build_month((emp_id, month)) for month in MONTHS]
        for emp_id in sorted(ids)
    }


def _parse_line(header: list[str], dataset: str, text: str) -> dict:
    fields = next(csv.reader([text]))
    values = {
        n: None if v in MISSING else v for n, v in zip(header, fields, strict=False)
    }
    amount = values.pop("sales", None) or values.pop("target", None)
    if sorted(header) != sorted(HEADERS.get(dataset, ["no such dataset"])):
        return {"status": "BAD_HEADER"}
    if len(fields) > len(header):
        return {"status": "EXTRA_FIELDS"}
    if amount and not re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", amount):
        return {"status": "BAD_AMOUNT"}
    return {"status": "OK", "amount": amount and Decimal(amount), **values}


def parse_uploads(uploads: Sequence[tuple]) -> Iterator[Line]:
    """Parse each non-empty data line of the uploaded files with Python's ``csv`` module."""
    for file_id, dataset, _, _, content in uploads:
        first, *rest = (
            (content or "").removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
        )
        header = next(csv.reader([first]), [])
        for line_no, text in enumerate(rest, start=2):
            if text:
                yield Line(
                    file_id, line_no, dataset, **_parse_line(header, dataset, text)
                )


def area_under_roc(scores_and_labels: Sequence[tuple[float, bool]]) -> float:
    """Compute ROC AUC as the probability that a random positive outscores a random negative."""
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
