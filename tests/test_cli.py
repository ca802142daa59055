"""Tests for the command-line interface."""

import pytest

from bonusbook.cli import build_parser, main
from bonusbook.queries.listing import QUERIES


def test_help_lists_all_queries():
    help_tokens = build_parser().format_help().split()
    assert set(QUERIES) <= set(help_tokens)


def test_passes_options_to_query_and_saves_result(spark, example_dir, tmp_path, capsys):
    output_dir = str(tmp_path / "best")
    options = [
        "--data-dir",
        example_dir,
        "--count",
        "1",
        "--above-pct",
        "20",
        "--save",
        output_dir,
    ]
    main(["top_performers", *options])
    assert "926.00" in capsys.readouterr().out
    assert [row.name for row in spark.read.parquet(output_dir).collect()] == ["Ann"]


@pytest.mark.parametrize(
    ("option", "message"),
    [
        ("--base-pct=-1", "zero or more"),
        ("--base-pct=five", "not a number"),
        ("--conf=x", "VALUE"),
    ],
)
def test_invalid_option_exits_with_error_message(capsys, option, message):
    with pytest.raises(SystemExit, match="2"):
        main(["incentive_detail", "--data-dir", "unused", option])
    assert message in capsys.readouterr().err


def test_missing_report_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["stored_dashboard", "--reports-dir", str(tmp_path)])
    assert "validation report is missing" in capsys.readouterr().err
