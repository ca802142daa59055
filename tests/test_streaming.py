"""Each stream ends at the batch result, however its rows arrive and wherever it is stopped."""

import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from bonusbook.incremental import employee_log
from bonusbook.queries import streams
from bonusbook.rules import DEFAULT_RULES
from bonusbook.settings import STREAM_BATCH_BYTES
from bonusbook.sources.inputs import read_inputs
from bonusbook.sources.tables import stream_table
from bonusbook.streaming.intake import DailyIngestionStats, UploadIngestion
from bonusbook.streaming.payouts import SpikeAlerts
from tests.support import brute_force
from tests.support.compare import to_multiset, expected_rows
from tests.support.failures import fail_before_write
from tests.support.tables import generate_dirty_year, tables_from_months, write_rows
from tests.support.uploads import UPLOADS


def _append_file(data, table, rows):
    """Add a file to a table's folder."""
    folder = data / f"{table}.parquet"
    path = folder / f"{len(list(folder.glob('*')))}.parquet"
    write_rows(path, table, rows)
    return path


@pytest.mark.parametrize(
    ("query", "streamed", "last_log"),
    [
        (streams.stream_payout_ledger, ["sales_actuals"], "first_sales"),
        (streams.stream_mom_spikes, ["sales_actuals"], "alerts"),
        (streams.stream_recon_by_month, ["sales_actuals", "sales_targets"], "months"),
        (streams.stream_quality_alerts, ["sales_actuals"], "alerts"),
        (streams.stream_daily_intake, ["sales_actuals"], "days"),
    ],
)
def test_a_stopped_stream_loses_and_repeats_nothing(
    spark, tmp_path, query, streamed, last_log
):
    data, out = tmp_path / "data", tmp_path / "out"
    tables = generate_dirty_year()
    for table in {"employees", "sales_targets"} - set(streamed):
        _append_file(data, table, tables[table])

    def run_after_delivery(part):
        for table in streamed:
            _append_file(data, table, tables[table][part::3])
        return query(spark, str(data), str(out))

    assert to_multiset(run_after_delivery(0)) == expected_rows(
        query.__name__, str(data)
    )
    # A stop after the results were stored but before Spark recorded that.
    for record in (out / "checkpoint" / "commits").iterdir():
        record.unlink()
    with fail_before_write(last_log, batch=1):
        with pytest.raises(StreamingQueryException, match="SimulatedStop"):
            run_after_delivery(1)
    assert to_multiset(run_after_delivery(2)) == expected_rows(
        query.__name__, str(data)
    )


@pytest.mark.parametrize(
    "query", [streams.stream_mom_spikes, streams.stream_recon_by_month]
)
def test_bucketed_state_with_hot_keys_ends_at_the_batch_result(
    spark_at_scale, tmp_path, query
):
    data = tmp_path / "data"
    tables = generate_dirty_year()
    streamed = ["sales_actuals", "sales_targets"][
        : 1 + (query is streams.stream_recon_by_month)
    ]
    for table in {"employees", "sales_targets"} - set(streamed):
        _append_file(data, table, tables[table])
    for part in range(3):
        for table in streamed:
            _append_file(data, table, tables[table][part::3])
        with mock.patch.object(employee_log, "is_worth_narrowing", return_value=True):
            result = query(spark_at_scale, str(data), str(tmp_path / "out"))
    assert to_multiset(result) == expected_rows(query.__name__, str(data))


def test_a_late_month_revises_and_then_withdraws_an_alert(spark, tmp_path):
    amounts = {"Jan": 100, "Feb": 200, "Mar": 400, "Apr": 800}
    tables = tables_from_months(
        *(("E1", month, sales, 1000) for month, sales in amounts.items())
    )
    january, february, march, april = tables.pop("sales_actuals")
    data = tmp_path / "data"
    out = str(tmp_path / "out")
    for table, rows in tables.items():
        _append_file(data, table, rows)

    for sales, changes in [
        ([january, april], [7.0]),
        ([february], [3.0]),
        ([march], []),
    ]:
        _append_file(data, "sales_actuals", sales)
        alerts = streams.stream_mom_spikes(spark, str(data), out).collect()
        assert [alert.mom_change for alert in alerts] == changes
    history = SpikeAlerts(
        out, read_inputs(spark, str(data)), DEFAULT_RULES
    ).alert_log.read()
    assert to_multiset(history.select("mom_change", "change")) == to_multiset(
        [(7, 1), (7, -1), (3, 1), (3, -1)]
    )


def test_a_running_stream_takes_in_a_file_however_old_its_date(spark, tmp_path):
    data = tmp_path / "data"
    _append_file(data, "sales_actuals", [(1, "E1", "Jan", 5)])
    job = DailyIngestionStats(str(tmp_path / "out"), spark)
    running = job.start(
        stream_table(spark, str(data), "sales_actuals"), "100 milliseconds"
    )
    try:
        running.processAllAvailable()
        late = _append_file(tmp_path, "sales_actuals", [(2, "E1", "Feb", 6)])
        os.utime(late, (10**9, 10**9))
        late.rename(data / "sales_actuals.parquet" / "late.parquet")
        running.processAllAvailable()
    finally:
        running.stop()
    assert job.result().collect() == [(None, 2, 0, 0, 0, 11)]


def test_uploads_are_stored_quarantined_and_logged(spark, tmp_path):
    file_by_file = spark.newSession()
    file_by_file.conf.set(STREAM_BATCH_BYTES.name, "1")
    data = tmp_path / "data"
    out = str(tmp_path / "out")
    for part in (2, 0, 1):
        _append_file(data, "csv_uploads", UPLOADS[part::3])
    with fail_before_write("load_log", batch=1), pytest.raises(StreamingQueryException):
        streams.stream_csv_uploads(file_by_file, str(data), out)
    load_log = streams.stream_csv_uploads(file_by_file, str(data), out)

    lines = list(brute_force.parse_uploads(UPLOADS))
    latest = {name: file_id for file_id, _, name, *_ in UPLOADS}

    def logged(file_id, dataset, name):
        own = [line for line in lines if line.file_id == file_id]
        statuses = [line.status for line in own]
        counts = map(statuses.count, ("OK", "BAD_HEADER", "EXTRA_FIELDS", "BAD_AMOUNT"))
        amount = sum(line.amount or 0 for line in own)
        return file_id, dataset, name, *counts, amount, latest[name] == file_id

    assert to_multiset(load_log) == to_multiset(
        logged(*upload[:3]) for upload in UPLOADS
    )
    job = UploadIngestion(out, spark)
    stored = job.lines.read()
    rejected = job.quarantine.read().drop("line")
    assert to_multiset(stored) == to_multiset(
        line[:3] + line[4:] for line in lines if line.status == "OK"
    )
    assert to_multiset(rejected) == to_multiset(
        line[:4] for line in lines if line.status != "OK"
    )
