"""Boundary tests for the anomaly detection thresholds."""

from itertools import groupby

import pytest

from bonusbook import Rules
from bonusbook.queries import anomalies
from tests.support.tables import tables_from_months, write_tables

# No sale in these tests reaches this target, so every payout is 5% of the sale.
HIGH_TARGET = 10**9


def _write_peer_tables(folder, *amounts):
    rows = ((f"E{i}", "Jan", sales, HIGH_TARGET) for i, sales in enumerate(amounts))
    return write_tables(folder, **tables_from_months(*rows))


def _collect_anomaly_details(anomalies_df):
    return [row.anomaly_detail for row in anomalies_df.collect()]


@pytest.mark.parametrize(
    ("amounts", "details"),
    [
        ([100] * 7 + [900], ["Z-score = 2.65 (threshold ±2.5)"]),
        ([900] * 7 + [100], ["Z-score = -2.65 (threshold ±2.5)"]),
        ([100] * 6 + [900], []),
        pytest.param([100] * 25 + [900] * 4, [], id="exactly at the limit"),
    ],
)
def test_flags_outliers_beyond_zscore_threshold(spark, tmp_path, amounts, details):
    assert (
        _collect_anomaly_details(
            anomalies.payout_outliers(spark, _write_peer_tables(tmp_path, *amounts))
        )
        == details
    )


def test_zscore_is_null_for_identical_payouts(spark, tmp_path):
    scores = anomalies.group_zscore(
        spark, _write_peer_tables(tmp_path, *["2.20"] * 7)
    ).collect()
    assert [row.zscore for row in scores] == [None] * 7


def test_sigma_clipping_flags_one_masked_outlier_per_pass_for_ten_passes(
    spark, tmp_path
):
    data_dir = _write_peer_tables(
        tmp_path, *[0] * 30, *(20 * 4**power for power in range(12))
    )
    outliers = anomalies.clipped_outliers(spark, data_dir).orderBy("round_no").collect()
    assert [(row.round_no, row.payout) for row in outliers] == [
        (pass_no, 4 ** (12 - pass_no)) for pass_no in range(1, 11)
    ]


def test_mom_change_is_rounded_before_threshold_check(spark, tmp_path):
    april_sales = {
        "at the limit": 50_000,
        "half rounds down": 50_010,
        "just over": "50010.20",
    }
    rows = [
        *((emp_id, "Jan", 20_000, HIGH_TARGET) for emp_id in april_sales),
        *((emp_id, "Apr", sales, HIGH_TARGET) for emp_id, sales in april_sales.items()),
        ("after zero", "Jan", 0, HIGH_TARGET),
        ("after zero", "Feb", 1000, HIGH_TARGET),
    ]
    spikes = anomalies.mom_spikes(
        spark, write_tables(tmp_path, **tables_from_months(*rows))
    ).collect()
    assert [(spike.emp_id, spike.anomaly_detail) for spike in spikes] == [
        ("just over", "Month-over-Month jump = +150.1% (threshold +150%)")
    ]


def test_anomaly_feed_matches_worked_example(spark, example_dir):
    assert _collect_anomaly_details(anomalies.anomaly_feed(spark, example_dir)) == [
        "Month-over-Month jump = +150.4% (threshold +150%)",
        "Sales value is NULL/missing",
        "Invalid sales = $-10",
    ]


def test_custom_thresholds_are_applied_and_reported(spark, example_dir):
    rules = Rules(zscore_limit="1.4", spike_limit="1.2")
    assert _collect_anomaly_details(anomalies.anomaly_feed(spark, example_dir, rules))[
        :3
    ] == [
        "Z-score = 1.41 (threshold ±1.4)",
        "Month-over-Month jump = +150.0% (threshold +120%)",
        "Month-over-Month jump = +150.4% (threshold +120%)",
    ]


def test_anomaly_feed_is_ordered_by_type(spark_at_scale, dirty_dir):
    feed = anomalies.anomaly_feed(spark_at_scale, dirty_dir).collect()
    assert [
        anomaly_type for anomaly_type, _ in groupby(row.anomaly_type for row in feed)
    ] == [
        "PAYOUT_OUTLIER",
        "MOM_SPIKE",
        "MISSING_VALUE",
        "NEGATIVE_SALE",
    ]
