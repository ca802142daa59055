"""Tests for custom regions, roles, peer groups and target ranges."""

import pytest

from bonusbook import Rules
from bonusbook.cli import build_parser
from bonusbook.queries import anomalies, files, quality, warehouse
from tests.support.tables import tables_from_months, write_tables

CENTRAL_RULES = Rules(
    regions=["Central"], roles=["Trainee"], target_ranges=["Trainee:100:200"]
)


def test_custom_region_is_generated_validated_and_loaded(spark, tmp_path):
    generated = files.generate_inputs(
        spark, str(tmp_path), 20, rules=CENTRAL_RULES
    ).collect()
    assert {(row.region, row.role) for row in generated} == {("Central", "Trainee")}
    assert all(100 <= row.target < 200 for row in generated)

    for rules, invalid_count, outcome in [
        (CENTRAL_RULES, 0, "LOADED"),
        (Rules(), 40, "CHECK"),
    ]:
        invalid_df = quality.invalid_entries(spark, str(tmp_path), rules)
        assert invalid_df.filter("region = 'Central'").count() == invalid_count
        summary_df = warehouse.warehouse_load(spark, str(tmp_path), rules=rules)
        assert summary_df.filter("dataset = 'employees'").collect() == [
            ("employees", outcome, 20)
        ]


@pytest.mark.parametrize(
    "query", [anomalies.payout_outliers, anomalies.clipped_outliers]
)
def test_seasonal_peak_is_not_an_outlier_in_monthly_peer_group(spark, tmp_path, query):
    baseline = [(f"E{number}", "Jan", 100, 1000) for number in range(10)]
    data_dir = write_tables(
        tmp_path, **tables_from_months(*baseline, ("E1", "Dec", 900, 1000))
    )
    assert query(spark, data_dir).count() == 1
    assert query(spark, data_dir, Rules(peer_columns=["region", "month"])).isEmpty()


@pytest.mark.parametrize(
    "setting",
    [
        {"regions": "West"},
        {"roles": []},
        {"peer_columns": ["name"]},
        {"target_ranges": ["AE:9:1"]},
    ],
)
def test_rejects_invalid_list_settings(setting):
    with pytest.raises(ValueError):
        Rules(**setting)


def test_generation_requires_target_range_for_each_role(spark, tmp_path):
    with pytest.raises(ValueError, match="Trainee"):
        files.generate_inputs(
            spark, str(tmp_path), 20, rules=Rules(roles=["AE", "Trainee"])
        )


def test_cli_accepts_list_options():
    arguments = ["configured_payout_run", "--data-dir", "unused", "--regions", "A", "B"]
    options = build_parser().parse_args(arguments)
    assert (options.regions, options.peer_columns) == (["A", "B"], ("region", "role"))
