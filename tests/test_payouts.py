"""Tests for bonus rules against hand-calculated values, and for report sort order."""

from decimal import Decimal

import pytest

from bonusbook import Rules
from bonusbook.operators.what_if import PLANS_PER_PASS
from bonusbook.queries import analysis, browsing, payouts, quality, warehouse
from bonusbook.rules import MONTHS
from tests.support.compare import to_multiset, expected_rows
from tests.support.tables import (
    generate_dirty_year,
    tables_from_months,
    with_ids,
    write_tables,
)


def _collect_by_employee_month(df, column):
    return sorted((row.emp_id, row.month, str(row[column])) for row in df.collect())


def test_ledger_pays_first_sale_per_employee_month_if_valid(spark, example_dir):
    assert _collect_by_employee_month(
        payouts.incentive_detail(spark, example_dir), "payout"
    ) == [
        ("A1", "Apr", "313.00"),
        ("A1", "Jan", "50.00"),
        ("A1", "Mar", "125.00"),
        ("A2", "Jan", "100.00"),
        ("A3", "Feb", "5.00"),
        ("A3", "Jan", "0.00"),
        ("A9", "Jan", "40.00"),
    ]


def test_view_keeps_duplicates_drops_unknown_employees_and_rounds_half_up(
    spark, example_dir
):
    assert _collect_by_employee_month(
        warehouse.v_incentive_calc(spark, example_dir), "payout"
    ) == [
        ("A1", "Apr", "313.00"),
        ("A1", "Apr", "313.00"),
        ("A1", "Feb", "900.00"),
        ("A1", "Jan", "50.00"),
        ("A1", "Mar", "125.00"),
        ("A2", "Jan", "100.00"),
        ("A3", "Feb", "5.01"),
        ("A3", "Jan", "0.00"),
    ]


def test_every_sale_has_a_disposition(spark, example_dir, tmp_path):
    audit_trail = sorted(
        quality.sales_disposition(spark, example_dir, str(tmp_path)).collect()
    )
    assert [sale.outcome for sale in audit_trail] == [
        *("PAID", "MISSING", "CONFLICT", "PAID", "PAID", "COPY"),
        *("PAID", "NEGATIVE", "NO_TARGET", "PAID", "PAID", "PAID_UNKNOWN_EMPLOYEE"),
    ]
    assert sum(sale.payout for sale in audit_trail) == 633
    quarantined = (
        spark.read.parquet(str(tmp_path / "quarantine")).orderBy("sale_id").collect()
    )
    assert quarantined == [
        sale for sale in audit_trail if not sale.outcome.startswith("PAID")
    ]


def test_reconciliation_lists_known_employees_and_marks_zero_variance_underpaid(
    spark, example_dir
):
    assert payouts.recon_by_employee(spark, example_dir).collect() == [
        ("A1", "Ann", "North", "SDR", 488, 150, 338, 225.3, "OVERPAID"),
        ("A2", "Bo", "South", "AE", 100, 100, 0, 0.0, "UNDERPAID"),
    ]


def test_ledger_rounds_before_subtraction_and_view_rounds_after(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **tables_from_months(("E1", "Jan", "100.08", "100.12"))
    )
    assert payouts.recon_detail(spark, data_dir).first().variance == Decimal("-0.01")
    assert warehouse.v_reconciliation(spark, data_dir).first().variance == 0


def test_rates_are_configurable(spark, example_dir):
    rules = Rules(above_pct="12.5", base_pct=2, expected_pct=4)
    df = payouts.recon_detail(spark, example_dir, rules).filter("emp_id = 'A1'")
    assert {
        row.month: (row.actual_payout, row.expected_payout) for row in df.collect()
    } == {
        "Jan": (20, 40),
        "Mar": (Decimal("156.25"), 40),
        "Apr": (Decimal("391.25"), 40),
    }


@pytest.mark.parametrize(
    "rule",
    [
        {"base_pct": -1},
        {"above_pct": "7.25"},
        {"above_pct": 1000},
        {"spike_limit": "NaN"},
    ],
)
def test_rejects_invalid_rules(rule):
    with pytest.raises(ValueError, match=next(iter(rule))):
        Rules(**rule)


def test_payout_is_exact_for_maximum_amount(spark, tmp_path):
    tables = tables_from_months(
        ("E1", "Jan", "9999999999999999.85", "9999999999999999.84")
    )
    plans = with_ids([("current", 5, 10, 100), ("higher bar", 5, 10, "100.1")])
    data_dir = write_tables(tmp_path, **tables, bonus_plans=plans)
    assert payouts.top_performers(spark, data_dir).first()[-1] == Decimal(
        "999999999999999.98"
    )
    costs = analysis.plan_costs(spark, data_dir).orderBy("plan_id").collect()
    assert [str(plan.plan_payout) for plan in costs] == [
        "999999999999999.98",
        "499999999999999.99",
    ]


def test_plan_costs_cover_all_plans_across_multiple_passes(spark, tmp_path):
    plans = with_ids(
        [(f"plan {n}", n / 10, 9 + n, 80.5 + n) for n in range(PLANS_PER_PASS + 2)]
    )
    data_dir = write_tables(tmp_path, **{**generate_dirty_year(), "bonus_plans": plans})
    assert to_multiset(analysis.plan_costs(spark, data_dir)) == expected_rows(
        "plan_costs", data_dir
    )


@pytest.mark.parametrize(
    ("sales", "target", "expected"),
    [
        pytest.param(
            1000, 800, (2500, 50, 1), id="the uplift that just meets the sale"
        ),
        pytest.param(1000, 500, (10000, 50, 1), id="the largest uplift"),
        pytest.param(1000, "499.99", (None, None, None), id="no uplift suffices"),
        pytest.param(
            "0.30", "0.20", (0, Decimal("0.03"), 0), id="the budget rounds to the cost"
        ),
    ],
)
def test_target_uplift_boundary_cases(spark, tmp_path, sales, target, expected):
    data_dir = write_tables(
        tmp_path, **tables_from_months(("E1", "Jan", sales, target))
    )
    assert analysis.budget_target_uplift(spark, data_dir).first()[-3:] == expected


def test_key_repairs_are_only_suggested_for_months_without_sales(spark, tmp_path):
    sales = [
        ("e1 ", "Jan", 200),
        ("E1", "JAN", 300),
        ("E1", "02", 50),
        ("E1", "Mar-25", 70),
        ("E1", "Mar", None),
        ("E1", "Sept", 80),
        ("E1", "Apr.", 90),
    ]
    targets = with_ids(
        [("E1", month, 100) for month in ("Jan", "Feb", "Mar", "Sep", "Sept")]
    )
    data_dir = write_tables(
        tmp_path, sales_actuals=with_ids(sales), sales_targets=targets
    )
    assert quality.key_repairs(spark, data_dir).orderBy("sale_id").collect() == [
        (1, "e1 ", "Jan", "E1", "Jan", 200, 100, 20),
        (3, "E1", "02", "E1", "Feb", 50, 100, Decimal("2.5")),
    ]


def test_top_performers_breaks_ties_by_employee_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **tables_from_months(*((f"E{n}", "Jan", 9, 1) for n in range(12)))
    )
    top_rows = payouts.top_performers(spark, data_dir, count=3).collect()
    assert [(row.position, row.emp_id) for row in top_rows] == [
        (1, "E0"),
        (2, "E1"),
        (3, "E10"),
    ]


def _abs_variance_desc_key(row):
    return (row.total_variance is None, -abs(row.total_variance or 0))


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (payouts.incentives_by_employee, lambda row: -row.total_payout),
        (payouts.incentives_by_region, lambda row: -row.total_payout),
        (payouts.incentives_by_role, lambda row: row.role),
        (
            payouts.incentives_by_month,
            lambda row: [*MONTHS, row.month].index(row.month),
        ),
        (payouts.recon_by_employee, _abs_variance_desc_key),
        (warehouse.sql_payout_by_employee, lambda row: -row.total_payout),
        (warehouse.sql_recon_by_employee, _abs_variance_desc_key),
    ],
)
def test_reports_are_sorted(spark, dirty_dir, query, key):
    keys = [key(row) for row in query(spark, dirty_dir).collect()]
    assert len(keys) > 1
    assert keys == sorted(keys)


def test_names_sort_with_dictionary_collation(spark, tmp_path):
    names = [
        " Zed",
        "emile",
        "Emile",
        "émile",
        "Émile",
        "emily",
        "Ørn",
        "zoe",
        "Zoë",
        "Ольга",
    ]
    tables = tables_from_months(*((name, "Jan", 9, 1) for name in names))
    tables["employees"] = with_ids(
        [(name, name, "North", "AE") for name in sorted(names)]
    )
    sorted_df = browsing.employees_sorted_by(
        spark, write_tables(tmp_path, **tables), "name", False
    )
    assert [row.name for row in sorted_df.collect()] == names[::-1]


def test_search_treats_wildcards_as_literals(spark, example_dir):
    df = browsing.search_employees(
        spark, example_dir, texts=["A_n", "a.n", "ANN", "ANN", "th"]
    )
    assert sorted(row[:2] for row in df.collect()) == [
        ("ANN", "A1"),
        ("th", "A1"),
        ("th", "A2"),
    ]


def test_key_repairs_match_full_strings_and_exclude_paid_months(spark, tmp_path):
    # Synthetic, intentionally misspelled keys. The first ID starts with a Cyrillic letter.
    expected = {
        ("\u0415001", "Jan"): "Jan",
        ("001", "February"): "Feb",
        ("E001", "Mär"): "Mar",
    }
    excluded_months = ("junk", "declined", "Apr-24", "SEP", "Sept")
    sales = [
        (*key, 20)
        for key in [*expected, *(("E001", month) for month in excluded_months)]
    ]
    months = ("Jan", "Feb", "Mar", "Apr", "Jun", "Sep", "Sept", "Dec")
    targets = with_ids([("E001", month, 100) for month in months])
    data_dir = write_tables(
        tmp_path, sales_actuals=with_ids(sales), sales_targets=targets
    )
    repairs = quality.key_repairs(spark, data_dir).collect()
    assert {(row.emp_id, row.month): row.meant_month for row in repairs} == expected
    assert {(row.meant_emp_id, row.owed) for row in repairs} == {("E001", 1)}
