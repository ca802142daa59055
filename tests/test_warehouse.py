"""Tests for warehouse tables, published views and stored SQL reports."""

import pytest

from bonusbook import Rules
from bonusbook.operators import constraints, views
from bonusbook.queries import warehouse as queries
from bonusbook.sources.catalog import INCENTIVES_TABLE, Warehouse, quarantine_table_name
from bonusbook.sources.datasets import DATASETS
from bonusbook.sources.inputs import read_dataset
from tests.support.compare import to_multiset, expected_rows

RULES = Rules(above_pct="12.5", base_pct=5, expected_pct="7.5")


@pytest.fixture(scope="module")
def loaded(spark, dirty_dir, example_dir, tmp_path_factory):
    """Warehouse loaded with the dirty dataset, overwriting an earlier load."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    queries.warehouse_load(spark, example_dir, warehouse_dir)
    queries.warehouse_load(spark, dirty_dir, warehouse_dir, RULES)
    return Warehouse.open(spark, warehouse_dir)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_each_raw_row_is_either_stored_or_quarantined(
    spark, loaded, dirty_dir, dataset
):
    stored = to_multiset(loaded.read(dataset.name))
    quarantined = to_multiset(
        loaded.read(quarantine_table_name(dataset)).drop("outcome")
    )
    assert stored
    assert quarantined
    assert stored + quarantined == to_multiset(
        dataset.own_columns(read_dataset(spark, dirty_dir, dataset))
    )


def test_loaded_tables_satisfy_all_constraints(loaded):
    inputs = loaded.inputs()
    assert constraints.not_null_violations(inputs).isEmpty()
    assert constraints.check_violations(inputs).isEmpty()
    assert constraints.foreign_key_violations(inputs).isEmpty()
    assert (
        constraints.primary_key_violations(inputs)
        .filter("dataset = 'employees'")
        .isEmpty()
    )


@pytest.mark.parametrize("view", [views.PAYOUT_VIEW, views.RECONCILIATION_VIEW])
def test_persistent_view_matches_temp_view(spark, loaded, view):
    views.publish(views.view_rows(loaded.inputs(), RULES))
    assert loaded.read(view).dtypes == spark.table(view).dtypes
    assert (
        to_multiset(loaded.read(view))
        == to_multiset(spark.table(view))
        != to_multiset([])
    )


def test_new_database_at_same_location_reads_existing_rows(spark, loaded):
    Warehouse.open(spark, loaded.folder, "reopened")
    assert to_multiset(spark.table("reopened.sales")) == to_multiset(
        loaded.read("sales")
    )
    assert spark.table(f"reopened.{INCENTIVES_TABLE}").isEmpty()


def test_rejects_existing_database_at_different_location(spark, loaded, tmp_path):
    with pytest.raises(ValueError, match="already lies"):
        Warehouse.open(spark, str(tmp_path), loaded.database)


def test_incentives_are_overwritten_and_have_unique_ids(
    spark_at_scale, dirty_dir, tmp_path
):
    for _ in range(2):
        queries.materialize_incentives(
            spark_at_scale, dirty_dir, str(tmp_path), database="pay"
        )
    stored = spark_at_scale.table("pay.incentives").collect()
    assert to_multiset(row[1:] for row in stored) == expected_rows(
        "materialize_incentives", dirty_dir
    )
    assert len({row.incentive_id for row in stored} - {None}) == len(stored)


def test_sql_reports_run_stores_reports_and_publishes_views(
    spark, dirty_dir, example_dir, tmp_path
):
    queries.sql_reports_run(spark, example_dir, str(tmp_path))
    summary = queries.sql_reports_run(spark, dirty_dir, str(tmp_path)).collect()
    assert len(summary) == 6
    for report, *_ in summary:
        assert to_multiset(spark.read.parquet(str(tmp_path / report))) == expected_rows(
            report, dirty_dir
        )
    for view in ("v_incentive_calc", "v_reconciliation"):
        assert to_multiset(spark.sql(f"SELECT * FROM {view}")) == expected_rows(
            view, dirty_dir
        )
