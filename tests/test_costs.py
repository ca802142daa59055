"""End-to-end tests of scan counts, shuffle volume and task skew under large-table query plans."""

import os
import re
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bonusbook.queries import learned, quality, reports, streams, updates, warehouse
from bonusbook.rules import MONTHS
from bonusbook.settings import (
    HOT_KEY_ROWS,
    PLAIN_REPORT_BYTES,
    SMALL_TABLE_BYTES,
    STREAM_BATCH_BYTES,
    TASK_BYTES,
)
from tests.support.compare import to_multiset, expected_rows
from tests.support.events import recorded
from tests.support.tables import tables_from_months, with_ids, write_rows, write_tables

TASKS = 4
UNSCALABLE_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|Python")


def _without_automatic_broadcasts(spark, small_table_bytes):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.name, small_table_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", str(TASKS))
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with broadcast joins disabled and a hot key threshold of 300 rows."""
    session = _without_automatic_broadcasts(spark, small_table_bytes=0)
    session.conf.set(HOT_KEY_ROWS.name, "300")
    return session


def _make_year_tables(employee_count, months=MONTHS):
    """Build tables whose amounts repeat every 100 employees, so same-size batches cost the same."""
    grid = product(range(employee_count), months)
    return tables_from_months(
        *((f"E{n}", m, n % 100 * 7 ** MONTHS.index(m) % 997, 500) for n, m in grid)
    )


def _is_scalable(event_log):
    return not any(
        UNSCALABLE_OPERATOR_PATTERN.search(node["nodeName"])
        for node in event_log.steps()
    )


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (streams.stream_mom_spikes, ["sales_actuals"]),
        (streams.stream_recon_by_month, ["sales_actuals", "sales_targets"]),
    ],
)
def test_micro_batch_shuffle_does_not_grow_with_history(
    spark, tmp_path, query, streamed
):
    session = _without_automatic_broadcasts(spark, small_table_bytes=0)
    session.conf.set(STREAM_BATCH_BYTES.name, "1")
    tables = _make_year_tables(4000, MONTHS[:3])
    data_dir = tmp_path / "data"
    for table in set(tables) - set(streamed):
        write_rows(data_dir / f"{table}.parquet", table, tables[table])
    for batch, table in product(range(10), streamed):
        path = data_dir / f"{table}.parquet" / f"{batch}.parquet"
        write_rows(path, table, tables[table][600 * batch :][:600])
        os.utime(path, (10**9 + batch,) * 2)
    checkpoint_dir = Path(session.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.iterdir())

    with recorded(session, tmp_path) as event_log:
        result_df = query(session, str(data_dir), str(tmp_path / "out"))
    # Skip the first batch, which also writes bucketed copies of the static tables.
    shuffle_counts = [
        event_log.shuffled_records()[str(batch)] for batch in range(1, 10)
    ]
    assert max(shuffle_counts) < 1.05 * min(shuffle_counts) < 10 * 600 * len(streamed)
    assert _is_scalable(event_log)
    assert set(checkpoint_dir.iterdir()) == staged_before
    assert to_multiset(result_df) == expected_rows(query.__name__, str(data_dir))


def test_payout_run_needs_at_most_five_sales_scans_and_two_shuffles(spark, tmp_path):
    """Allow one shuffle to deduplicate and one for the ledger. Others move a row per employee."""
    data_dir = write_tables(tmp_path / "data", **_make_year_tables(1000))
    session = _without_automatic_broadcasts(spark, small_table_bytes=10_000)
    with recorded(session, tmp_path) as event_log:
        reports.full_payout_run(session, data_dir).collect()
    assert _is_scalable(event_log)
    assert 0 < event_log.scans_of("sales_actuals") <= 5
    assert event_log.shuffled_records().total() < 2 * 25_000 + 12_000


def test_stored_view_splits_hot_key_without_session_tuning(spark, cluster, tmp_path):
    tables = _make_year_tables(400)
    hot_sales = [("E0", "Jan", amount) for amount in range(6000)]
    tables["sales_actuals"] = with_ids(
        [sale[1:] for sale in tables["sales_actuals"]] + hot_sales
    )
    data_dir = write_tables(tmp_path / "data", **tables)
    with recorded(cluster, tmp_path) as load_log:
        warehouse.warehouse_load(
            cluster, data_dir, str(tmp_path / "tables"), database="house"
        )
    # One scan samples the keys; the other validates and writes the rows.
    assert load_log.scans_of("sales_actuals") == 2
    assert _is_scalable(load_log)

    reader = spark.newSession()
    reader.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    reader.conf.set("spark.sql.adaptive.enabled", "false")
    with recorded(reader, tmp_path) as read_log:
        rows = (
            reader.table("house.v_incentive_calc")
            .groupBy("emp_id")
            .agg(F.count("*"))
            .collect()
        )
    assert dict(rows) == {f"E{i}": 12 for i in range(400)} | {"E0": 6012}
    records_per_task = read_log.largest_stage()
    assert max(records_per_task) < 2 * sum(records_per_task) / len(records_per_task)


def _get_compression_codecs(files, *columns):
    """Return the codecs used by the non-empty Parquet files that contain all of ``columns``."""
    footers = (pq.read_metadata(file) for file in files)
    matching = (
        f for f in footers if f.num_rows and set(columns) <= set(f.schema.names)
    )
    return {footer.row_group(0).column(0).compression for footer in matching}


def test_large_configured_run_compresses_reports_and_tables(
    spark, example_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set(PLAIN_REPORT_BYTES.name, "0")
    teams_df = reports.configured_payout_run(session, example_dir, str(tmp_path))
    assert to_multiset(teams_df) == expected_rows("configured_payout_run", example_dir)
    assert {file.suffix for file in tmp_path.rglob("detail_records/part-*")} == {".gz"}
    assert _get_compression_codecs(tmp_path.rglob("*.parquet")) == {"ZSTD"}


def _get_staged_files(query, spark, data_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing = set(checkpoint_dir.iterdir())
    query(spark, data_dir)
    return [
        file
        for d in set(checkpoint_dir.iterdir()) - existing
        for file in d.rglob("*.parquet")
    ]


def test_incentive_report_stages_ledger_with_zstd(spark, example_dir):
    files = _get_staged_files(reports.incentive_report, spark, example_dir)
    assert _get_compression_codecs(files, "sale_id", "payout") == {"ZSTD"}


@pytest.mark.parametrize(
    "query",
    [
        quality.conflicting_submissions,
        quality.repeated_payouts,
        warehouse.warehouse_load,
        quality.primary_key_violations,
    ],
)
def test_large_table_uses_more_tasks_than_default_shuffle_partitions(
    spark, tmp_path, query
):
    data_dir = write_tables(tmp_path / "data", **_make_year_tables(500))
    session = _without_automatic_broadcasts(spark, small_table_bytes=0)
    sales_bytes = Path(data_dir, "sales_actuals.parquet").stat().st_size
    session.conf.set(TASK_BYTES.name, sales_bytes // (4 * TASKS))
    with recorded(session, tmp_path) as event_log:
        rows = to_multiset(query(session, data_dir))
    assert rows == expected_rows(query.__name__, data_dir)
    records_per_task = event_log.largest_stage()
    assert max(records_per_task) < sum(records_per_task) / (2 * TASKS)


def test_anomaly_scoring_stages_ledger_with_zstd(spark, example_dir):
    files = _get_staged_files(learned.learned_anomaly_score, spark, example_dir)
    assert _get_compression_codecs(files, "sale_id") == {"ZSTD"}


def test_reading_stored_ledger_avoids_full_shuffle(cluster, tmp_path):
    data_dir = write_tables(tmp_path / "data", **_make_year_tables(100))
    ledger_df = updates.incremental_incentives(cluster, data_dir)
    with recorded(cluster, tmp_path) as event_log:
        rows = to_multiset(ledger_df)
    assert rows == expected_rows("incremental_incentives", data_dir)
    assert event_log.shuffled_records().total() < rows.total() / 10


def test_duplicate_counts_bounds_task_size_under_skew(spark, tmp_path):
    tables = _make_year_tables(500)
    duplicates = [("E0", "Jan", 5), (None, None, None)] * 3000 + [("E1", "Feb", 7)]
    tables["sales_actuals"] = with_ids(
        [sale[1:] for sale in tables["sales_actuals"]] + duplicates
    )
    targets = [target[1:] for target in tables["sales_targets"]]
    tables["sales_targets"] = with_ids(targets + [(None, "Jan", 500)] * 3000)
    data_dir = write_tables(tmp_path / "data", **tables)
    session = _without_automatic_broadcasts(spark, small_table_bytes=0)
    session.conf.set(HOT_KEY_ROWS.name, "300")
    sales_bytes = Path(data_dir, "sales_actuals.parquet").stat().st_size
    session.conf.set(TASK_BYTES.name, sales_bytes // (4 * TASKS))
    with recorded(session, tmp_path) as event_log:
        counts = to_multiset(quality.duplicate_counts(session, data_dir))
    assert counts == expected_rows("duplicate_counts", data_dir)
    records_per_task = event_log.largest_stage()
    assert max(records_per_task) < sum(records_per_task) / (2 * TASKS)


def test_dashboard_refresh_shuffles_each_employee_list_once(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **_make_year_tables(1000))
    session = _without_automatic_broadcasts(spark, small_table_bytes=10_000)
    with recorded(session, tmp_path) as event_log:
        cards = to_multiset(reports.dashboard_refresh(session, data_dir))
    assert cards == expected_rows("dashboard_refresh", data_dir)
    # Allow two shuffles of all inputs, plus one row per employee for each of the totals,
    # anomaly flags, three headcounts and two employee lists.
    assert event_log.shuffled_records().total() < 2 * 25_000 + 7 * 1000 + 500


def test_dashboard_refresh_stages_totals_and_anomalies_with_zstd(spark, dirty_dir):
    files = _get_staged_files(reports.dashboard_refresh, spark, dirty_dir)
    assert (
        _get_compression_codecs(files, "emp_id", "total_payout")
        == _get_compression_codecs(files, "anomaly_type")
        == {"ZSTD"}
    )
