"""Tests for CSV uploads, exports and ingestion of third-party CSV files."""

from decimal import Decimal

import pytest

from bonusbook.queries import files, payouts, reports, warehouse
from bonusbook.sources.csv_files import parse_lines
from bonusbook.sources.datasets import EMPLOYEES, SALES
from bonusbook.sources.inputs import read_dataset
from bonusbook.sources.reports import ReportStore
from bonusbook.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import to_multiset
from tests.support.tables import EDGE_CASE_NAMES, with_ids, write_tables
from tests.support.uploads import UPLOADS


@pytest.fixture(scope="module")
def uploads_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("uploads"), csv_uploads=UPLOADS[::-1])


def _annual_totals(lines):
    def get_valid_rows(dataset, *columns):
        valid_lines = (
            line for line in lines if (line.dataset, line.status) == (dataset, "OK")
        )
        return [
            (line[:2], *(getattr(line, name) for name in columns))
            for line in valid_lines
        ]

    entries = brute_force.ledger(
        {
            "employees": get_valid_rows("employees", *EMPLOYEES.columns),
            "sales_actuals": get_valid_rows("sales", "emp_id", "month", "amount"),
            "sales_targets": get_valid_rows("targets", "emp_id", "month", "amount"),
        }
    )
    by_employee = brute_force.group_by_key(
        entries, lambda e: (e.emp_id, e.name, e.region, e.role)
    )
    return [
        (
            *employee,
            sum(entry.sales for entry in group),
            sum(entry.target or 0 for entry in group),
            sum(entry.payout for entry in group),
            sum(
                entry.target is not None and entry.sales > entry.target
                for entry in group
            ),
        )
        for employee, group in by_employee.items()
        if None not in employee
    ]


@pytest.mark.parametrize("folder", ["uploads_dir", "sample_dir", "empty_dir"])
def test_upload_parsing_matches_reference_csv_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = brute_force.parse_uploads(
        read_table(spark, data_dir, "csv_uploads").collect()
    )
    assert to_multiset(files.csv_scan(spark, data_dir)) == to_multiset(expected)


def test_malformed_quotes_do_not_abort_parsing(spark, tmp_path):
    # Synthetic lines with intentionally malformed quoting.
    malformed = ['"B1,Jan,5', 'B"1,Jan,5', '"B1"x,Jan,5', '"' * 99_999]
    upload = (
        1,
        "sales",
        "sales.csv",
        None,
        "\n".join(["emp_id,month,sales", *malformed, "B2,Jan,5"]),
    )
    parsed = files.csv_scan(
        spark, write_tables(tmp_path, csv_uploads=[upload])
    ).collect()
    assert [line.line_no for line in parsed] == [2, 3, 4, 5, 6]
    assert (parsed[-1].status, parsed[-1].amount) == ("OK", 5)


@pytest.mark.parametrize(
    ("session", "folder"),
    [
        ("spark_at_scale", "uploads_dir"),
        ("spark", "sample_dir"),
        ("spark", "empty_dir"),
    ],
)
def test_csv_payout_run_uses_latest_upload_per_file(request, tmp_path, session, folder):
    spark, data_dir = map(request.getfixturevalue, (session, folder))
    uploads = sorted(read_table(spark, data_dir, "csv_uploads").collect())
    latest = {upload.file_name: upload for upload in uploads}
    lines = list(brute_force.parse_uploads(latest.values()))

    assert to_multiset(
        files.csv_payout_run(spark, data_dir, str(tmp_path))
    ) == to_multiset(_annual_totals(lines))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("line")
    assert to_multiset(quarantine_df) == to_multiset(
        line[:4] for line in lines if line.status != "OK"
    )


def test_csv_payout_run_overwrites_previous_output(
    spark, sample_dir, uploads_dir, tmp_path
):
    files.csv_payout_run(spark, sample_dir, str(tmp_path))
    files.csv_payout_run(spark, uploads_dir, str(tmp_path))
    payout_rows = spark.read.parquet(str(tmp_path / "payouts")).collect()
    assert sum(entry.payout for entry in payout_rows) == Decimal("400.05")


def test_export_preserves_special_characters_and_overwrites_output(
    spark, dirty_dir, tmp_path
):
    # Synthetic strings that exercise CSV edge cases.
    texts = [
        *EDGE_CASE_NAMES,
        '"',
        '\\"',
        ",",
        "\n",
        "\n\n#",
        "\ufeffmark",
        "\u2028",
        "nul\0",
        '"\n"',
    ]
    employees = with_ids([(text,) * 4 for text in texts])
    export_dir = tmp_path / "export"
    files.csv_sink(spark, dirty_dir, str(export_dir))
    exported_df = files.csv_sink(
        spark, write_tables(tmp_path / "data", employees=employees), str(export_dir)
    )

    expected = with_ids([(text or None,) * 4 for text in texts])
    assert to_multiset(exported_df.select("row_id", *EMPLOYEES.columns)) == to_multiset(
        expected
    )
    headers = {part.read_bytes().split(b"\n")[0] for part in export_dir.glob("*/*.csv")}
    assert headers == {
        b"emp_row,emp_id,name,region,role",
        b"sale_id,emp_id,month,sales",
        b"target_id,emp_id,month,target",
    }


def test_export_refuses_to_overwrite_input(spark, example_dir):
    with pytest.raises(ValueError, match="could replace the inputs"):
        files.csv_sink(spark, example_dir, f"{example_dir}/")


def test_third_party_csv_columns_are_mapped_and_cast_by_header(spark, tmp_path):
    (tmp_path / "sales.csv").write_bytes(
        b"\xef\xbb\xbfmonth,sales,emp_id\r\nJan,325.0,E1\r\nFeb,,E1\r\nNA,NaN,E2\r\nMar,-5.25,E2"
    )
    (tmp_path / "employees.csv").write_text(
        'emp_id,name,region,role\nE1,"Lee,\nKim",null,AE\n'
    )
    assert sorted(read_dataset(spark, str(tmp_path), SALES).collect()) == [
        (1, "E1", "Jan", 325),
        (2, "E1", "Feb", None),
        (3, "E2", None, None),
        (4, "E2", "Mar", Decimal("-5.25")),
    ]
    employees_df = read_dataset(spark, str(tmp_path), EMPLOYEES)
    assert employees_df.collect() == [(1, "E1", "Lee,\nKim", None, "AE")]


@pytest.mark.parametrize(
    "text",
    [
        "sale_id,emp_id,month,sales\r\n9,E1,Jan,5\r\n4,E1,Jan,7\r\n",
        "emp_id,sent by,month,sales,sale_id\nE1,Jo,Jan,5,9\nE1,Jo,Jan,7,4\n",
    ],
)
def test_explicit_row_ids_take_precedence_over_line_order(spark, tmp_path, text):
    (tmp_path / "sales.csv").write_bytes(text.encode())
    assert payouts.clean_sales(spark, str(tmp_path)).collect() == [(4, "E1", "Jan", 7)]


def test_line_order_is_preserved_across_input_splits(spark_at_scale, tmp_path):
    (tmp_path / "sales.csv").mkdir()
    for name, amounts in {"a.csv": range(1, 40), "b.csv": range(40, 6001)}.items():
        lines = [
            "emp_id,month,sales",
            *(f"E{amount % 50},Jan,{amount}" for amount in amounts),
        ]
        (tmp_path / "sales.csv" / name).write_text("\n".join(lines))

    sales = read_dataset(spark_at_scale, str(tmp_path), SALES).collect()
    assert sorted((sale.sale_id, sale.sales) for sale in sales) == [
        (n, n) for n in range(1, 6001)
    ]
    deduplicated = payouts.clean_sales(spark_at_scale, str(tmp_path)).collect()
    assert sorted(sale.sales for sale in deduplicated) == list(range(1, 51))


def test_rejects_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("emp_id,month,revenue\nE1,Jan,5\n")
    with pytest.raises(ValueError, match="revenue"):
        read_dataset(spark, str(tmp_path), SALES)


def test_malformed_lines_are_quarantined_counted_and_excluded_from_payouts(
    spark, tmp_path
):
    # Synthetic, intentionally malformed lines mapped to their expected status.
    bad_lines = {
        "1,E1,Jan,1,200.00": "EXTRA_FIELDS",
        "3,E1,Mar,1e3": "BAD_AMOUNT",
        "4,E1,Apr,12.345": "BAD_AMOUNT",
        '5,E1,Apr,"1,200.00"': "BAD_AMOUNT",
        "x,E1,Apr,5": "BAD_ROW_ID",
    }
    lines_by_dataset = {
        "employees": ["emp_id,name,region,role", 'E1,"Lee, Kim",North,AE'],
        "sales": [
            "sale_id,emp_id,month,sales",
            *bad_lines,
            *("2,E1,Feb,NA", "6,E1,May,40", "7,E1,Jun"),
        ],
        "targets": [
            "emp_id,month,target",
            *(f"E1,{m},99" for m in ("Jan", "Mar", "Apr", "May")),
        ],
    }
    for name, lines in lines_by_dataset.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    store = ReportStore(spark, str(tmp_path / "out"))

    summary = reports.full_payout_run(spark, str(tmp_path), store.folder).first()
    assert summary.grand_total_payout == 2
    assert (summary.total_missing_values, summary.total_invalid_entries) == (2, 5)
    assert dict(store.quarantined().select("line", "status").collect()) == bad_lines
    outcomes_df = warehouse.warehouse_load(spark, str(tmp_path)).filter(
        "dataset = 'sales'"
    )
    counts = dict(outcomes_df.drop("dataset").collect())
    assert counts == {"LOADED": 3, "BAD_AMOUNT": 3, "EXTRA_FIELDS": 1, "BAD_ROW_ID": 1}


def test_export_round_trip_preserves_null_like_strings(spark, tmp_path):
    employees = with_ids([("E1", "NA", "null", "two\nlines")])
    files.csv_sink(
        spark, write_tables(tmp_path / "data", employees=employees), str(tmp_path)
    )
    assert read_dataset(spark, str(tmp_path), EMPLOYEES).collect() == employees


@pytest.mark.parametrize(
    ("dataset", "values"), [(SALES, "Jan,5"), (EMPLOYEES, '"Lee, K",East,AE')]
)
def test_large_file_with_row_ids_is_read_in_parallel(
    spark_at_scale, tmp_path, dataset, values
):
    header = ",".join([dataset.row_id, *dataset.columns])
    lines = [header, *(f"{row_id},E1,{values}" for row_id in range(6000))]
    (tmp_path / f"{dataset.name}.csv").write_text("\n".join(lines))
    parsed_df = parse_lines(spark_at_scale, str(tmp_path), dataset).filter(
        "status = 'OK'"
    )
    rows_per_partition = to_multiset(parsed_df.selectExpr("spark_partition_id()"))
    assert len(rows_per_partition) > 8
    assert rows_per_partition.total() == 6000
