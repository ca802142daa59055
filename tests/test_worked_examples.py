"""Expected results calculated by hand, independently of any SQL. All test data is synthetic.

Ledger for the worked example (sales / target / payout):

    A1 Ann North SDR   Jan 1000/1000/50    Mar 1250/1000/125    Apr 3130/1000/313
    A2 Bo  South AE    Jan 2000/2000/100
    A3 Cy  null  AE    Jan 0/0/0           Feb 100.10/200/5.00
    A9 not listed      Jan 400/100/40

Unlike the ledger, the views include payouts for A1's second February sale (900) and April
duplicate (313), round A3's February payout up to 5.01 and exclude A9.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from bonusbook.queries import analysis, anomalies, browsing, payouts, quality, updates
from bonusbook.queries.listing import QUERIES
from tests.support.compare import to_multiset
from tests.support.tables import (
    WORKED_EXAMPLE,
    tables_from_months,
    with_ids,
    write_tables,
)

ANN = ("A1", "Ann", "North", "SDR")
BO = ("A2", "Bo", "South", "AE")
MISSING = "Sales value is NULL/missing"
NEGATIVE = "Invalid sales = $-10"
SPIKE = "Month-over-Month jump = +150.4% (threshold +150%)"

WORKED_EXAMPLE_RESULTS = {
    "anomaly_report": [(3, 0, 1, 1, 1, 1, 1, 1)],
    "dashboard_refresh": [
        (
            "$633",
            "7.1%",
            "42.9%",
            3,
            "$588",
            "$250",
            "+$338",
            "1 / 0",
            3,
            0,
            1,
            2,
            "ISSUES FOUND",
        )
    ],
    "invalid_samples": [
        ("negative sales", 1, 1, "A2", "Feb", "-10"),
        ("invalid months sales", 1, 1, "A2", "Sept", "500"),
        ("invalid regions", 1, 1, "A3", "–", "AE"),
    ],
    "validation_checklist": [
        (
            1,
            "Missing Values",
            "sales.csv",
            2,
            "Rows excluded from incentive calculation",
        ),
        (
            2,
            "Duplicate Rows",
            "sales.csv",
            1,
            "Duplicates dropped (keep first occurrence)",
        ),
        (
            3,
            "Negative Sales",
            "sales.csv",
            1,
            "Flagged as anomaly, excluded from payout",
        ),
        (
            4,
            "Invalid Regions",
            "employees.csv",
            1,
            "Checked against: North/South/East/West",
        ),
        (5, "Invalid Roles", "employees.csv", 0, "Checked against: SDR/AE/Manager"),
    ],
    "conflicting_submissions": [("A1", "Feb", 2, 2, None, 9000, True)],
    "coverage_gaps": [
        ("A1", "Feb", "MISSING", 50),
        ("A2", "Feb", "NEGATIVE", 100),
        *(
            (emp_id, month, "NO_DATA", None)
            for emp_id in ("A2", "A3")
            for month in ("Mar", "Apr")
        ),
        *(
            (emp_id, month, "NO_DATA", None)
            for emp_id in ("A1", "A2", "A3")
            for month in ("May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
        ),
    ],
    "sql_payout_by_region": [
        ("North", 1, 17510, 5000, 1701, 9.0, 1),
        ("South", 1, 2000, 2000, 100, 5.0, 2),
        (None, 1, Decimal("100.10"), 200, Decimal("5.01"), 5.0, 3),
    ],
    "sql_payout_by_month": [
        ("Jan", 150, 3, 1),
        ("Feb", Decimal("905.01"), 2, 2),
        ("Mar", 125, 1, 3),
        ("Apr", 626, 2, 4),
    ],
    "sql_top_performers": [
        (1, "A1", "Ann", "SDR", "North", 1701),
        (2, "A2", "Bo", "AE", "South", 100),
        (3, "A3", "Cy", "AE", None, Decimal("5.01")),
    ],
    # A3's February variance is 5.005 - 10, which rounds to -5.00 and not to 5.01 - 10.
    "sql_recon_by_month": [
        ("Jan", 150, 150, 0, 1),
        ("Feb", Decimal("905.01"), 60, 845, 2),
        ("Mar", 125, 50, 75, 3),
        ("Apr", 626, 100, 526, 4),
    ],
    "ledger_view_gap": [
        ("A1", 3, 5, 488, 1701, 1213),
        ("A3", 2, 2, 5, Decimal("5.01"), Decimal("0.01")),
        ("A9", 1, 0, 40, 0, -40),
    ],
    "quality_anomalies": [
        (*ANN, "Feb", None, None, 0, "MISSING_VALUE", MISSING, "LOW"),
        (*BO, "Feb", -10, None, 0, "NEGATIVE_SALE", NEGATIVE, "HIGH"),
    ],
    "anomaly_watchlist": [
        ("A1", "MEDIUM", 0, 1, 1, 2, 488, 338),
        ("A2", "HIGH", 1, 0, 0, 1, 100, 0),
    ],
    "display_employee_table": [
        (*ANN, "$5,380", "$3,000", "$488", "10%", "2/12"),
        (*BO, "$2,000", "$2,000", "$100", "5%", "0/12"),
    ],
    "display_role_cards": [("AE", 2, "$105", "5%"), ("SDR", 1, "$488", "8.3%")],
    "display_recon_table": [
        (*ANN, "$488", "$150", "+$338", "+225.3%", "OVERPAID"),
        (*BO, "$100", "$100", "+$0", "+0%", "UNDERPAID"),
    ],
    "display_anomaly_table": [
        ("MEDIUM", "MoM Spike", *ANN, "Apr", "$3,130", "$313", SPIKE),
        ("LOW", "Missing Value", *ANN, "Feb", "—", "$0", MISSING),
        ("HIGH", "Negative Sale", *BO, "Feb", "$-10", "$0", NEGATIVE),
    ],
    "payout_statements": [
        ("A1", "Jan", 1000, 1000, 50, 1000, 1000, 50, 0),
        ("A1", "Mar", 1250, 1000, 125, 2250, 2000, 175, 1),
        ("A1", "Apr", 3130, 1000, 313, 5380, 3000, 488, 2),
        ("A2", "Jan", 2000, 2000, 100, 2000, 2000, 100, 0),
        ("A3", "Jan", 0, 0, 0, 0, 0, 0, 0),
        ("A3", "Feb", Decimal("100.10"), 200, 5, Decimal("100.10"), 200, 5, 0),
        ("A9", "Jan", 400, 100, 40, 400, 100, 40, 1),
    ],
    "attainment_histogram": [
        ("SDR", 100, 1, 50, 1 / 3),
        ("SDR", 125, 1, 125, 1 / 3),
        ("SDR", 201, 1, 313, 1 / 3),
        ("AE", 51, 1, 5, 0.5),
        ("AE", 100, 1, 100, 0.5),
        (None, 201, 1, 40, 1.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, example_dir):
    def run_query(query):
        return to_multiset(QUERIES[query](spark, example_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {query: pool.submit(run_query, query) for query in WORKED_EXAMPLE_RESULTS}


@pytest.mark.parametrize("query", WORKED_EXAMPLE_RESULTS)
def test_query_matches_worked_example(results, query):
    assert results[query].result() == to_multiset(WORKED_EXAMPLE_RESULTS[query])


def test_payout_cube_distinguishes_null_region_from_grand_total(spark, example_dir):
    cube_df = analysis.payout_cube(spark, example_dir).filter(
        "all_roles AND all_months"
    )
    assert to_multiset(
        cube_df.select("all_regions", "region", "headcount", "total_variance")
    ) == to_multiset(
        [
            (True, None, 4, 368),
            (False, None, 2, 30),
            (False, "North", 1, 338),
            (False, "South", 1, 0),
        ]
    )


def test_ties_have_same_rank_but_distinct_sort_positions(spark, tmp_path):
    tables = tables_from_months(
        ("E0", "Jan", 200, 999), ("E1", "Jan", 200, 999), ("E2", "Jan", 100, 999)
    )
    employees = [
        ("E0", "Zoe", "North", "AE"),
        ("E1", "émile", "South", "AE"),
        ("E2", "Fay", "North", "AE"),
    ]
    data_dir = write_tables(tmp_path, **tables | {"employees": with_ids(employees)})
    ranks = [row[4:] for row in sorted(analysis.peer_rank(spark, data_dir).collect())]
    assert ranks == [(10, 3, 1, 1, 1 / 3), (10, 3, 1, 1, 1 / 3), (5, 3, 3, 2, 0)]
    positions = [
        row[-2:] for row in sorted(browsing.sort_employees(spark, data_dir).collect())
    ]
    assert positions == [(1, 3), (2, 1), (3, 2)]


def test_duplicate_target_and_employee_keys_multiply_payout(spark, tmp_path):
    tables = tables_from_months(
        ("E1", "Jan", 200, 500), ("E1", "Jan", 7, 100), ("E2", "Jan", 1, 1)
    )
    tables["employees"].append((9, "E1", "Again", "East", "AE"))
    repeated_payouts_df = quality.repeated_payouts(
        spark, write_tables(tmp_path, **tables)
    )
    assert repeated_payouts_df.collect() == [(1, "E1", "Jan", 200, 2, 2, 60, 10, 50)]


def test_target_is_prior_year_sales_across_gaps_and_year_boundaries(spark, tmp_path):
    prices = {(2023, 12): 100.0, (2024, 3): 50.0, (2024, 12): 100.0, (2025, 3): 125.095}
    line_items = [(1, price, datetime(*month, 15)) for month, price in prices.items()]
    payouts_df = payouts.multi_year_payouts(
        spark, write_tables(tmp_path, lineitem=line_items)
    )
    assert sorted(payouts_df.collect()) == [
        (1, date(2024, 12, 1), 100, 100, 5, None, False),
        (1, date(2025, 3, 1), Decimal("125.10"), 50, Decimal("12.51"), 5, True),
    ]


@pytest.fixture(scope="module")
def changed_dir(spark, tmp_path_factory):
    """Write the worked example with employee changes, sales corrections and audit records."""
    march = datetime(2025, 3, 1)
    april = datetime(2025, 4, 1, 0, 0, 1)
    changes = [
        ("A1", "UPSERT", "Ann", "West", "SDR", march),
        ("A1", "UPSERT", "Ann", "East", "AE", march),
        ("A1", "UPSERT", "Ann", "East", "AE", datetime(2025, 3, 9)),
        ("A1", "UPSERT", "Ann", "East", "Manager", april),
        ("A2", "DELETE", None, None, None, march),
        ("A2", "UPSERT", "Bo", "South", "AE", april),
        ("A3", "upsert", "Cy", "West", "AE", march),
    ]
    corrections = [
        (2, "DELETE", None, None, None, march),
        (7, "UPSERT", "A2", "Jan", 1000, april),
        (7, "UPSERT", "A2", "Jan", 9999, march),
        (5, "DELETE", None, None, None, march),
    ]
    audits = [
        (5, None, False),
        (5, None, True),
        (5, None, None),
        (4, None, False),
        (1, None, True),
    ]
    feeds = {
        "employee_changes": changes,
        "sales_corrections": corrections,
        "sale_audits": audits,
    }
    feeds = {table: with_ids(rows) for table, rows in feeds.items()}
    return write_tables(tmp_path_factory.mktemp("changed"), **WORKED_EXAMPLE, **feeds)


def test_payout_uses_assignment_in_effect_at_month_start(spark, changed_dir):
    payouts_df = analysis.payout_by_assignment(spark, changed_dir).filter(
        "month IN ('Mar', 'Apr')"
    )
    assert to_multiset(payouts_df) == to_multiset(
        [("Mar", "East", "AE", 1, 125), ("Apr", "East", "AE", 1, 313)]
    )


def test_true_up_adjusts_for_corrections_but_not_deleted_duplicates(spark, changed_dir):
    adjustments = [("A1", "Feb", 0, 900, 900), ("A2", "Jan", 100, 50, -50)]
    assert to_multiset(updates.payout_true_up(spark, changed_dir)) == to_multiset(
        adjustments
    )


def test_employee_history_merges_unchanged_periods_and_splits_on_gaps(
    spark, changed_dir, tmp_path
):
    march = datetime(2025, 3, 1)
    april = datetime(2025, 4, 1, 0, 0, 1)
    updates.employee_history(spark, changed_dir, str(tmp_path))
    assert sorted(
        updates.employee_history(spark, changed_dir, str(tmp_path)).collect()
    ) == [
        ("A1", 1, "Ann", "North", "SDR", None, march, None),
        ("A1", 2, "Ann", "East", "AE", march, april, 2),
        ("A1", 3, "Ann", "East", "Manager", april, None, 4),
        ("A2", 1, "Bo", "South", "AE", None, march, None),
        ("A2", 2, "Bo", "South", "AE", april, None, 6),
        ("A3", 1, "Cy", None, "AE", None, None, None),
    ]


def test_score_equal_to_threshold_is_not_flagged(spark, changed_dir):
    """March sales rose by exactly 150% and passed the audit; April rose by 150.4% and failed."""
    scorecard_df = anomalies.detector_scorecard(spark, changed_dir)
    rows = scorecard_df.filter(
        "detector = 'MOM_SPIKE' AND threshold IN (1.4, 1.5, 1.6)"
    ).collect()
    assert [row[2:] for row in sorted(rows)] == [
        (2, 1, 1, 1, 0.5, 0.5),
        (1, 1, 0, 1, 1.0, 0.5),
        (0, 0, 0, 2, None, 0.0),
    ]


def test_overpayment_is_carried_forward_until_offset_by_earnings(spark, tmp_path):
    tables = tables_from_months(
        ("E1", "Jan", 2000, 500), ("E1", "Feb", 1000, 1000), ("E1", "Mar", 3e3, 1)
    )
    timestamps = datetime(2025, 1, 31, 23), datetime(2025, 3, 1), None
    tables["sales_actuals"] = [
        (*sale, ts) for sale, ts in zip(tables["sales_actuals"], timestamps)
    ]
    tables["sales_corrections"] = [
        (1, 1, "UPSERT", "E1", "Jan", 400, datetime(2025, 2, 1))
    ] * 2
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "out"
    updates.monthly_pay_runs(spark, data_dir, str(output_dir))
    assert to_multiset(
        updates.monthly_pay_runs(spark, data_dir, str(output_dir))
    ) == to_multiset(
        [
            ("E1", date(2025, 1, 1), 200, 200, 200, 0),
            ("E1", date(2025, 2, 1), 20, 0, 200, 180),
            ("E1", date(2025, 3, 1), 70, 0, 200, 130),
            ("E1", None, 370, 170, 370, 0),
        ]
    )
    assert (
        spark.read.parquet(
            str(output_dir / "pay_runs" / "run_month=2025-01-01")
        ).count()
        == 1
    )


def test_matching_sales_sequences_group_employees_transitively(spark, tmp_path):
    sales_by_employee = {
        "E3": [20, 40, 60, 1, 2],
        "E2": [20, 40, 60, 80, 100],
        "E10": [3, 4, 60, 80, 100],
        "E4": [20, 40, None, 80, 100],
        "E5": [0, 0, 0, 20, 40],
        "E6": [0, 0, 0, 20, 40],
    }
    months = ("Jan", "Feb", "Mar", "Apr", "May")
    rows = [
        (emp_id, month, sales, 1000)
        for emp_id in sales_by_employee
        for month, sales in zip(months, sales_by_employee[emp_id])
    ]
    result_df = quality.double_credited_sales(
        spark, write_tables(tmp_path, **tables_from_months(*rows))
    )
    assert sorted(result_df.collect()) == [
        ("E10", "E10", 3, 3, 240, 12),
        ("E2", "E10", 3, 5, 300, 15),
        ("E3", "E10", 3, 3, 120, 6),
    ]
