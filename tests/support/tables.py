"""Small input tables for tests. All people and amounts are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bonusbook.rules import MONTHS, REGIONS, ROLES
from bonusbook.sources.tables import SCHEMAS

Tables = dict[str, list[tuple]]


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write one Parquet file. Amounts may be numbers or strings; short rows are null-padded."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))

    def coerce(field: pa.Field, value: object) -> object:
        is_amount = pa.types.is_decimal(field.type) and value is not None
        return Decimal(str(value)) if is_amount else value

    records = [
        {f.name: coerce(f, v) for f, v in zip(schema, row, strict=False)}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=200)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def with_ids(rows: Sequence[tuple]) -> list[tuple]:
    """Prepend a sequential ID, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def shuffle_rows(tables: Tables, seed: int = 0) -> Tables:
    """Return a copy of the tables with their rows in random order."""
    rng = random.Random(seed)
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}


def tables_from_months(*rows: tuple, role: str = "AE", region: str = "North") -> Tables:
    """Build clean input tables from (emp_id, month, sales, target) tuples."""
    ids = dict.fromkeys(emp_id for emp_id, *_ in rows)
    return {
        "employees": with_ids(
            [(emp_id, f"Name {emp_id}", region, role) for emp_id in ids]
        ),
        "sales_actuals": with_ids(
            [(emp_id, month, sales) for emp_id, month, sales, _ in rows]
        ),
        "sales_targets": with_ids(
            [(emp_id, month, target) for emp_id, month, _, target in rows]
        ),
    }


# A year of data small enough to verify by hand, with one row for each error-prone rule.
WORKED_EXAMPLE = {
    "employees": with_ids(
        [
            ("A1", "Ann", "North", "SDR"),
            ("A2", "Bo", "South", "AE"),
            ("A3", "Cy", None, "AE"),
        ]
    ),
    "sales_actuals": with_ids(
        [
            ("A1", "Jan", 1000),
            ("A1", "Feb", None),
            ("A1", "Feb", 9000),
            ("A1", "Mar", 1250),
            ("A1", "Apr", 3130),
            ("A1", "Apr", 3130),
            ("A2", "Jan", 2000),
            ("A2", "Feb", -10),
            ("A2", "Sept", 500),
            ("A3", "Jan", 0),
            ("A3", "Feb", "100.10"),
            ("A9", "Jan", 400),
        ]
    ),
    "sales_targets": with_ids(
        [
            *(("A1", month, 1000) for month in MONTHS[:4]),
            ("A2", "Jan", 2000),
            ("A2", "Feb", 2000),
            ("A3", "Jan", 0),
            ("A3", "Feb", 200),
            ("A9", "Jan", 100),
        ]
    ),
}

# Synthetic edge cases and deliberately malformed values.
EDGE_CASE_NAMES = (
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "50% Club",
        "a_b",
        "#1",
        'Jo "JJ" Ray',
        '""',
        "Lee, Kim",
    ),
    *("back\\slash", "ends in \\", "two\nlines", " padded ", "tab\there", "x" * 3000),
    *("Émile", "émile", "Emile", "emile", "Zoë", "zoe", "Ørn", "李雷", "Ольга", "🙂"),
)
EDGE_CASE_IDS = (None, None, "", "e007", "E008 ", " E009", "E999", "É1")
EDGE_CASE_MONTHS = (None, "", "Sept", "JAN", "Mär", " Oct", "03", "Mar-25")
EDGE_CASE_REGIONS = (None, "", "north", "West ", "Süd")
EDGE_CASE_ROLES = (None, "", "ae", "Intern")
EDGE_CASE_AMOUNTS = (
    None,
    None,
    "0",
    "0.01",
    "0.10",
    "0.30",
    "-0.40",
    "-2.50",
    "-7250.50",
    "99999999.99",
)
EDGE_CASE_CHANGE_TYPES = (None, "upsert", "INSERT")

_START = datetime(2025, 1, 1)


class _DirtyYearGenerator:
    """Generates a year of data with edge cases in every column and hot keys in every table."""

    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)
        self.ids = [f"E{number:03d}" for number in (*range(1, 41), 100, 101, 1000)]

    def spoil(
        self, value: object, edge_cases: Sequence, probability: float = 0.06
    ) -> object:
        return (
            self.draw.choice(edge_cases) if self.draw.random() < probability else value
        )

    def amount(self) -> Decimal | None:
        cents = self.draw.choice([1, 10, 10, 5000]) * self.draw.randint(1, 40) + 50_000
        value = self.spoil(Decimal(cents).scaleb(-2), EDGE_CASE_AMOUNTS, 0.12)
        return None if value is None else Decimal(value)

    def time(self) -> datetime | None:
        month_start = datetime(2025, self.draw.randint(1, 12), 1)
        random_day = _START + timedelta(days=self.draw.randint(-40, 420), hours=23)
        after_month_start = month_start + timedelta(microseconds=1)
        return self.spoil(
            self.draw.choice([month_start, after_month_start, random_day]), [None]
        )

    def person(self) -> tuple:
        region = self.spoil(self.draw.choice(REGIONS), EDGE_CASE_REGIONS, 0.2)
        role = self.spoil(self.draw.choice(ROLES), EDGE_CASE_ROLES, 0.2)
        return self.draw.choice(EDGE_CASE_NAMES), region, role

    def figure(self, emp_id: str, month: str) -> tuple:
        return (
            self.spoil(emp_id, EDGE_CASE_IDS),
            self.spoil(month, EDGE_CASE_MONTHS, 0.1),
            self.amount(),
        )

    def figures(self, hot_keys: list[tuple[str, str]]) -> list[tuple]:
        counts = (0, 1, 1, 1, 1, 1, 1, 1, 2)
        grid = [
            (e, m)
            for e in self.ids
            for m in MONTHS
            for _ in range(self.draw.choice(counts))
        ]
        keys = self.draw.sample(grid + hot_keys, len(grid) + len(hot_keys))
        return [self.figure(*key) for key in keys]

    def change_type(self) -> str | None:
        return self.spoil(
            self.draw.choice(["UPSERT", "UPSERT", "DELETE"]), EDGE_CASE_CHANGE_TYPES
        )

    def correction(self) -> tuple:
        sale_id = self.spoil(self.draw.randint(1, 950), [None, 5, 5, 5], 0.4)
        sale_fields = self.figure(self.draw.choice(self.ids), self.draw.choice(MONTHS))
        return sale_id, self.change_type(), *sale_fields, self.time()

    def employee_change(self) -> tuple:
        emp_id = self.spoil(
            self.draw.choice(self.ids), [*EDGE_CASE_IDS, *["E004"] * 20], 0.4
        )
        return emp_id, self.change_type(), *self.person(), self.time()

    def audit(self) -> tuple:
        sale_id = self.spoil(self.draw.randint(1, 950), [None, 8, 8])
        return (
            sale_id,
            self.time(),
            self.draw.choice([True, False, False, None]),
            "checked",
        )

    def order_line(self) -> tuple:
        edge_prices = [
            None,
            float("nan"),
            float("inf"),
            1e12,
            -1e12,
            1.005,
            2.675,
            0.0,
            -900.125,
        ]
        price = self.spoil(round(self.draw.uniform(1, 900), 3), edge_prices, 0.2)
        ship_date = self.spoil(
            _START + timedelta(days=self.draw.randint(0, 1200)), [None]
        )
        return self.draw.choice([1, 1, 1, 2, 3, 4, 5, None]), price, ship_date

    def redelivered(self, feed: list[tuple]) -> list[tuple]:
        return feed + self.draw.choices(feed, k=len(feed) // 5)


def generate_dirty_year(seed: int = 1, *, hot_targets: int = 300) -> Tables:
    """Generate all tables except uploads, with nulls, ties, duplicates and key skew.

    About a third of the rows share one hot key: E001 in sales, E002 in targets and E003 in
    employees. E004 is duplicated in all three.
    """
    gen = _DirtyYearGenerator(seed)
    employee_ids = [
        *gen.ids[:-4],
        *gen.ids[-3:],
        *gen.ids[4:9],
        *["E003"] * 24,
        *["E004"] * 3,
    ]
    shared_keys = [("E004", "May")] * 20
    sales = gen.figures([("E001", "Jan")] * 300 + shared_keys)
    corrections = with_ids([gen.correction() for _ in range(300)])
    changes = with_ids([gen.employee_change() for _ in range(150)])
    tables = {
        "employees": with_ids(
            [(gen.spoil(e, EDGE_CASE_IDS), *gen.person()) for e in employee_ids]
        ),
        "sales_actuals": with_ids([(*sale, gen.time()) for sale in sales]),
        "sales_targets": with_ids(
            gen.figures([("E002", "Feb")] * hot_targets + shared_keys)
        ),
        "sales_corrections": gen.redelivered(corrections),
        "employee_changes": gen.redelivered(changes),
        "sale_audits": with_ids([gen.audit() for _ in range(200)]),
        "lineitem": [gen.order_line() for _ in range(600)],
        "bonus_plans": with_ids(
            [
                ("current", 5, 10, 100),
                ("renewal", 5, 10, 100),
                ("near miss", "4.5", "9.5", "97.5"),
                ("all or nothing", 0, "14.1", "125.3"),
                ("no bar", "7.5", "2.5", 0),
            ]
        ),
    }
    return shuffle_rows(tables, seed)
