"""Tests for synthetic data generation and defect injection."""

from collections import Counter
from functools import partial

import pytest

from bonusbook.queries import files, reports
from bonusbook.rules import DEFAULT_RULES, MONTHS, REGIONS, ROLES
from bonusbook.sources.inputs import read_inputs
from tests.support.compare import to_multiset
from tests.support.tables import (
    generate_dirty_year,
    shuffle_rows,
    with_ids,
    write_tables,
)

TARGET_RANGES = {role: (low, high) for role, low, high in DEFAULT_RULES.target_ranges}

EMPLOYEE_COUNT = 1200
INJECTED_ANOMALIES = {
    ("E005", "Sep"): (245_000, "SPIKE"),
    ("E012", "Mar"): (-5_000, "NEGATIVE"),
}
DUPLICATED_KEYS = {("E001", "Jan"), ("E001", "Feb")}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("generated"))


@pytest.fixture(scope="module")
def generated(spark, folder):
    files.generate_inputs(spark, folder, EMPLOYEE_COUNT + 1)
    return (
        files.generate_inputs(spark, folder, EMPLOYEE_COUNT)
        .orderBy("sale_id")
        .collect()
    )


def test_generates_twelve_months_per_employee_with_duplicates_last(generated):
    keys = [
        (f"E{number:03d}", month)
        for number in range(1, EMPLOYEE_COUNT + 1)
        for month in MONTHS
    ]
    assert [(row.sale_id, row.emp_id, row.month) for row in generated] == with_ids(
        keys + keys[:2]
    )
    assert [row[1:] for row in generated[-2:]] == [row[1:] for row in generated[:2]]


def test_amounts_span_configured_range_for_each_role(generated):
    for role, (low, high) in TARGET_RANGES.items():
        rows = [row for row in generated if row.role == role and row.sales is not None]
        sales = [
            row.sales
            for row in rows
            if (row.emp_id, row.month) not in INJECTED_ANOMALIES
        ]
        ranges = [
            ([row.target for row in rows], low, high),
            (sales, low * 0.8, high * 1.3),
        ]
        for amounts, lower_bound, upper_bound in ranges:
            assert lower_bound <= min(amounts) < lower_bound * 1.01
            assert upper_bound * 0.99 < max(amounts) < upper_bound
            assert all(amount % 1 == 0 for amount in amounts)


@pytest.mark.parametrize(("column", "values"), [("region", REGIONS), ("role", ROLES)])
def test_employees_are_uniformly_distributed(generated, column, values):
    expected_counts = dict.fromkeys(values, len(generated) / len(values))
    assert dict(Counter(row[column] for row in generated)) == pytest.approx(
        expected_counts, rel=0.2
    )


def test_written_files_match_returned_rows(spark, folder, generated):
    inputs = read_inputs(spark, folder)
    joined_df = inputs.sales.join(inputs.targets, ["emp_id", "month"]).join(
        inputs.employees, "emp_id"
    )
    assert to_multiset(joined_df.select(*generated[0].asDict())) == to_multiset(
        generated
    )


def test_checks_detect_exactly_the_injected_defects(spark, folder, generated):
    assert reports.validation_report(spark, folder).first() == (3, 2, 1, "ISSUES FOUND")
    severe_anomalies = reports.filter_anomalies(spark, folder).collect()
    assert {(row.emp_id, row.month) for row in severe_anomalies} == set(
        INJECTED_ANOMALIES
    )


def test_seed_determines_rows_regardless_of_partitioning(
    spark_at_scale, generated, tmp_path
):
    generate_at_scale = partial(
        files.generate_inputs, spark_at_scale, str(tmp_path), EMPLOYEE_COUNT
    )
    assert to_multiset(generate_at_scale()) == to_multiset(generated)
    assert to_multiset(generate_at_scale(seed=1)) != to_multiset(generated)


def test_dataset_scales_with_employee_count_and_has_minimum_size(
    spark, dirty_dir, empty_dir
):
    employee_count = len(generate_dirty_year()["employees"])
    assert files.generate_dataset(spark, dirty_dir).count() == 12 * employee_count + 2
    assert files.generate_dataset(spark, empty_dir).count() == 12 * 12 + 2


def test_defect_injection_is_independent_of_row_order(spark, spark_at_scale, tmp_path):
    sales = [sale[:4] for sale in generate_dirty_year()["sales_actuals"]]
    sales += [
        (5000, "E005", "Sep", None),
        (5001, "E012", "Mar", 7),
        (5002, "E012", "Mar", 8),
    ]
    injected_df = files.inject_defects(
        spark, write_tables(tmp_path / "a", sales_actuals=sales)
    )
    nulled_sale_ids = {
        row.sale_id for row in injected_df.filter("defect = 'MISSING'").collect()
    }

    expected = []
    for sale_id, *key, amount in sales:
        if (
            sale_id in nulled_sale_ids
            and amount is not None
            and tuple(key) not in {*INJECTED_ANOMALIES, *DUPLICATED_KEYS}
        ):
            expected.append((sale_id, *key, None, "MISSING"))
        else:
            expected.append(
                (sale_id, *key, *INJECTED_ANOMALIES.get(tuple(key), (amount, None)))
            )
    duplicates = sorted(sale for sale in sales if sale[1:3] in DUPLICATED_KEYS)
    expected += [
        (new_id, *sale[1:], "DUPLICATE")
        for new_id, sale in enumerate(duplicates, start=5003)
    ]

    assert len(nulled_sale_ids) == 3
    assert to_multiset(injected_df) == to_multiset(expected)
    reordered_dir = write_tables(
        tmp_path / "b", **shuffle_rows({"sales_actuals": sales})
    )
    assert to_multiset(
        files.inject_defects(spark_at_scale, reordered_dir)
    ) == to_multiset(expected)


def test_defect_injection_skips_missing_keys(spark, empty_dir, tmp_path):
    data_dir = write_tables(
        tmp_path, sales_actuals=[(1, None, None, 5), (2, "E5", "Sep", None)]
    )
    assert files.inject_defects(spark, data_dir).orderBy("sale_id").collect() == [
        (1, None, None, None, "MISSING"),
        (2, "E5", "Sep", None, None),
    ]
    assert files.inject_defects(spark, empty_dir).isEmpty()
