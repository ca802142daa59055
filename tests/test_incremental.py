"""Tests for incremental tables: late-arriving data, idempotency and failure recovery."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bonusbook.incremental.batch_log import BatchLog
from bonusbook.incremental.merged_table import MergeOnReadTable
from bonusbook.incremental.stored_ledger import StoredLedger
from bonusbook.operators.changes import SALES_CORRECTIONS
from bonusbook.queries import updates
from bonusbook.rules import DEFAULT_RULES
from bonusbook.sources.inputs import read_inputs
from bonusbook.sources.tables import read_table
from tests.support.compare import to_multiset, expected_rows
from tests.support.failures import SimulatedStop, fail_before_write
from tests.support.tables import generate_dirty_year, tables_from_months, write_tables


@pytest.fixture
def log(spark, tmp_path):
    return BatchLog(spark, str(tmp_path), "id bigint")


def _ids(df):
    return sorted(row[0] for row in df.collect())


def test_append_is_idempotent_and_rejects_out_of_order_batches(spark, log):
    assert _ids(log.read()) == []
    log.append(0, spark.range(2))
    log.append(0, spark.range(5))
    with pytest.raises(ValueError, match="must come before batch 2"):
        log.append(2, spark.range(5))
    assert _ids(log.read()) == [0, 1]


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, log, tmp_path):
    log.append(0, spark.range(1))
    log.append(1, spark.range(5, 9))
    (tmp_path / "batch-00000001" / "_SUCCESS").unlink()
    assert _ids(log.read()) == [0]
    log.append(1, spark.range(1, 3))
    assert _ids(log.read()) == [0, 1, 2]


def test_snapshot_supersedes_earlier_batches(spark, log):
    log.append(0, spark.range(1))
    log.append(1, spark.range(1, 2))
    log.restate(1, spark.range(7, 8))
    log.append(2, spark.range(2, 3))
    assert [_ids(log.read(batch_id)) for batch_id in range(3)] == [[0], [7], [2, 7]]


def test_late_sale_updates_retracts_or_restores_payout(spark, tmp_path):
    amounts = {1: 300, 2: None, 3: 200, 4: 100, 5: 900}
    tables = tables_from_months(("E1", "Jan", 0, 1000))
    tables["sales_actuals"] = [
        (sale_id, "E1", "Jan", sales) for sale_id, sales in amounts.items()
    ]
    inputs = read_inputs(spark, write_tables(tmp_path / "data", **tables))
    ledger = StoredLedger(str(tmp_path / "ledger"), inputs, DEFAULT_RULES)

    arrivals_and_payouts = [(4, [5]), (3, [10]), (2, []), (5, []), (1, [15]), (1, [15])]
    for batch_id, (sale_id, expected_payouts) in enumerate(arrivals_and_payouts):
        ledger.apply(batch_id, inputs.sales.filter(F.col("sale_id") == sale_id))
        if amounts[sale_id] is None:
            ledger.compact()
        assert [
            entry.payout for entry in ledger.entries().collect()
        ] == expected_payouts


def test_ledger_recovers_from_mid_batch_failure(spark, dirty_dir, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    with fail_before_write("first_sales", batch=1), pytest.raises(SimulatedStop):
        updates.incremental_incentives(spark, dirty_dir, ledger_dir)

    tables = generate_dirty_year()
    mid_year = datetime(2025, 7, 1)
    tables["sales_actuals"] = [
        s for s in tables["sales_actuals"] if s[-1] and s[-1] < mid_year
    ]
    first_half_dir = write_tables(tmp_path / "first_half", **tables)
    ledger = StoredLedger(ledger_dir, read_inputs(spark, dirty_dir), DEFAULT_RULES)
    assert to_multiset(ledger.entries()) == expected_rows(
        "stream_payout_ledger", first_half_dir
    )

    for _ in range(2):
        recovered_df = updates.incremental_incentives(spark, dirty_dir, ledger_dir)
        assert to_multiset(recovered_df) == expected_rows(
            "incremental_incentives", dirty_dir
        )


@pytest.mark.parametrize(
    "query", [updates.merge_sales_corrections, updates.merge_employee_changes]
)
def test_change_feed_merge_is_idempotent(spark, dirty_dir, tmp_path, query):
    query(spark, dirty_dir, str(tmp_path))
    assert to_multiset(query(spark, dirty_dir, str(tmp_path))) == expected_rows(
        query.__name__, dirty_dir
    )


def test_merge_handles_overlapping_and_out_of_order_batches(spark, dirty_dir, tmp_path):
    changes_df = read_table(spark, dirty_dir, SALES_CORRECTIONS.table)
    table = MergeOnReadTable(spark, str(tmp_path), SALES_CORRECTIONS)
    table.create_if_absent(read_table(spark, dirty_dir, "sales_actuals"))
    table.merge(changes_df.filter("correction_id > 180"))
    table.compact()
    table.merge(changes_df.filter("correction_id < 120"))
    table.merge(changes_df.filter("correction_id BETWEEN 100 AND 200"))

    assert to_multiset(table.rows()) == expected_rows(
        "merge_sales_corrections", dirty_dir
    )
    invalid_changes = {
        change
        for change in changes_df.collect()
        if None in (change.sale_id, change.issued_at)
        or change.change_type not in ("UPSERT", "DELETE")
    }
    assert to_multiset(table.quarantined()) == to_multiset(invalid_changes)


def test_batch_compaction_limits_files_read(spark, log):
    for batch_id in range(18):
        log.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert (_ids(log.read()), len(log.read().inputFiles())) == (list(range(18)), 4)
    assert _ids(log.read(through=9)) == list(range(10))
    assert _ids(log.read_since(3)) == list(range(3, 18))


def test_rerun_ingests_new_rows_and_is_otherwise_a_noop(spark, tmp_path):
    tables = tables_from_months(
        *(("E1", month, 0, 1000) for month in ("Jan", "Feb", "Sep"))
    )
    february = datetime(2025, 2, 1)
    october = datetime(2025, 10, 1)
    ledger_dir = tmp_path / "ledger"
    tables["sales_actuals"] = []

    def append_and_run(*new_sales, cutoffs=updates.CLOSING_DATES):
        tables["sales_actuals"] += new_sales
        data_dir = write_tables(tmp_path / "data", **tables)
        df = updates.incremental_incentives(
            spark, data_dir, str(ledger_dir), cutoffs=cutoffs
        )
        return sorted(df.select("month", "payout").collect())

    assert append_and_run((5, "E1", "Jan", 100, february)) == [("Jan", 5)]
    assert append_and_run((6, "E1", "Sep", 200, october)) == [("Jan", 5), ("Sep", 10)]
    assert append_and_run((1, "E1", "Jan", 300, february)) == [("Jan", 15), ("Sep", 10)]
    all_payouts = [("Feb", 20), ("Jan", 15), ("Sep", 10)]
    assert (
        append_and_run((7, "E1", "Feb", 400, None), cutoffs=["2025-03-01"])
        == all_payouts
    )
    mtimes_before = {path: path.stat().st_mtime_ns for path in ledger_dir.rglob("*")}
    assert append_and_run() == all_payouts
    assert {
        path: path.stat().st_mtime_ns for path in ledger_dir.rglob("*")
    } == mtimes_before
