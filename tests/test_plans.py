"""Plan utilities match standard Spark results and keep partitions balanced under key skew."""

import threading
from unittest import mock

import pytest
from pyspark.sql import functions as F

from bonusbook import Inputs
from bonusbook.operators import ledger
from bonusbook.operators.cleaning import clean_sales
from bonusbook.operators.gathering import colocate_by_employee
from bonusbook.plans import joins, ordering, staging
from bonusbook.plans.components import component_labels
from bonusbook.plans.concurrency import run_once, run_concurrently
from bonusbook.plans.sizing import is_small
from bonusbook.plans.skew import KeyDistribution, Salt
from bonusbook.queries import anomalies, payouts
from bonusbook.settings import HOT_KEY_ROWS, SMALL_TABLE_BYTES
from tests.support.compare import to_multiset, get_physical_plan

TASKS = 16


@pytest.fixture(scope="module")
def cluster(spark):
    """Session with broadcasts disabled, many shuffle partitions and a 1,000-row hot key threshold."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.name, "0")
    session.conf.set(HOT_KEY_ROWS.name, "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(TASKS))
    return session


def _make_key_distribution(spark, num_rows, key_expr, id_col):
    df = spark.range(num_rows).selectExpr(f"id AS {id_col}", f"{key_expr} AS key")
    return KeyDistribution(df, ["key"], [id_col])


def _max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def _join(left, right, how, **options):
    return joins.skew_aware_join(
        left.rows,
        right.rows,
        ["key"],
        how,
        left_loads=[left],
        right_loads=[right],
        **options,
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how, match_nulls):
    """Key 1 is hot on the left, 2 on the right, 3 and null on both; 4 and 5 are unmatched."""
    left_key = "if(id < 80, array(1, 3, NULL, 4)[int(id % 4)], id % 9 * 2)"
    right_key = "if(id < 80, array(2, 3, NULL, 5)[int(id % 4)], id % 3 * 5 + 1)"
    left = _make_key_distribution(spark_at_scale, 100, left_key, "left_id")
    right = _make_key_distribution(spark_at_scale, 100, right_key, "right_id")
    salted_df = _join(left, right, how, match_nulls=match_nulls)
    unsalted_df = joins.equi_join(
        left.rows, right.rows, ["key"], how, match_nulls=match_nulls
    )
    assert "_left_share" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(unsalted_df)


@pytest.mark.parametrize(
    ("hot_key", "hot_side", "how"),
    [
        (0, "left", "inner"),
        (0, "right", "inner"),
        (0, "right", "left"),
        ("NULL", "left", "left"),
    ],
)
def test_salted_join_spreads_hot_key_across_partitions(cluster, hot_key, hot_side, how):
    skewed = _make_key_distribution(
        cluster, 60_000, f"if(id % 3 = 0, {hot_key}, id)", "skewed_id"
    )
    uniform = _make_key_distribution(cluster, 60_000, "id", "even_id")
    left, right = (skewed, uniform) if hot_side == "left" else (uniform, skewed)
    assert _max_partition_fraction(left.rows.join(right.rows, "key", how)) > 1 / 4
    assert _max_partition_fraction(_join(left, right, how)) < 1.5 / TASKS


def test_detects_hot_keys_for_each_composite_key_prefix(cluster):
    key_exprs = ("id % 3 AS emp_id", "if(id % 3 = 0, 0, id) AS month")
    df = cluster.range(30_000).selectExpr("id", *key_exprs)
    distribution = KeyDistribution(df, ["emp_id", "month"], ["id"])
    assert len(Salt.of(["emp_id"], [distribution]).shares) == 3
    assert len(Salt.of(["emp_id", "month"], [distribution]).shares) == 1


def test_detects_hot_key_in_small_employee_table_from_sales_fan_out(spark):
    employees_df = spark.range(45_000).selectExpr(
        "id AS emp_row", "string(id * sign(id % 3)) AS emp_id"
    )
    assert is_small(employees_df)
    assert (
        len(
            Salt.of(["emp_id"], [Inputs(employees_df, None, None).employee_load]).shares
        )
        == 1
    )


def test_broadcasts_only_small_tables(spark, cluster, sample_dir):
    assert "BroadcastHashJoin" in get_physical_plan(
        payouts.incentive_detail(spark, sample_dir)
    )
    assert "Broadcast" not in get_physical_plan(
        payouts.incentive_detail(cluster, sample_dir)
    )


@pytest.mark.parametrize(
    "query", [payouts.incentive_detail, payouts.top_performers, anomalies.period_change]
)
def test_no_input_is_shuffled_twice(cluster, sample_dir, query):
    """Expect one shuffle for sales and targets combined, and one for the employee table."""
    plan = get_physical_plan(query(cluster, sample_dir))
    assert plan.count("Exchange") == 2
    assert "submitted_at" not in plan


def _make_skewed_inputs(spark, hot_key_month_expr, sale_id="id"):
    """Build inputs in which a third of the sales belong to one employee ID."""
    key_exprs = ("string(id div 12) AS emp_id", "string(id % 12) AS month")
    amount_expr = "CAST(id AS decimal(18,2))"
    sales_df = spark.range(60_000).selectExpr(
        f"{sale_id} AS sale_id",
        "string(if(id % 3 = 0, 0, id div 12)) AS emp_id",
        f"string(if(id % 3 = 0, {hot_key_month_expr}, id % 12)) AS month",
        f"{amount_expr} AS sales",
    )
    targets_df = spark.range(60_000).selectExpr(
        "id AS target_id", *key_exprs, f"{amount_expr} AS target"
    )
    return Inputs(spark.range(0), sales_df, targets_df)


@pytest.mark.parametrize(
    "sale_id", ["id", "-id", "struct(id % 7 AS file_id, id AS line_no)"]
)
def test_hot_key_deduplication_preserves_first_sales(cluster, sale_id):
    inputs = _make_skewed_inputs(cluster, "nullif(id % 13, 12)", sale_id)
    colocated_df = colocate_by_employee(inputs.sales_load, inputs.target_load)
    assert colocated_df.filter("emp_id = '0'").count() < 500
    assert _max_partition_fraction(colocated_df) < 1.5 / TASKS

    payable_df = ledger.payable_sales(inputs)
    joined_df = clean_sales(inputs.sales).join(inputs.targets, ["emp_id", "month"])
    assert to_multiset(payable_df) == to_multiset(joined_df.select(payable_df.columns))


def test_skips_colocation_for_hot_key_with_high_month_cardinality(cluster):
    inputs = _make_skewed_inputs(cluster, "id")
    assert colocate_by_employee(inputs.sales_load, inputs.target_load) is None


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    table_df = spark.range(100_000).selectExpr("string(id % 50000) AS key")
    batch_df = spark.range(0, 60_000, 100).selectExpr("string(id) AS key")
    matches = to_multiset(table_df.join(batch_df, "key", "left_semi"))
    prefiltered = to_multiset(
        joins.prefilter_by_batch_keys(table_df, batch_df, ["key"])
    )
    assert matches <= prefiltered
    assert prefiltered.total() < 1.1 * matches.total()
    assert joins.prefilter_by_batch_keys(batch_df, table_df, ["key"]) is batch_df


def test_row_numbers_are_consecutive_across_partitions(cluster):
    df = cluster.range(5_000).selectExpr("id", "if(id % 3 = 0, 0, hash(id)) AS score")
    numbered_rows = ordering.with_row_number(
        df, [F.desc("score"), "id"], "place"
    ).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.score, row.id))
    assert [row.place for row in sorted_rows] == list(range(1, 5_001))


def test_lag_is_correct_and_balanced_for_hot_keys(cluster):
    distribution = _make_key_distribution(
        cluster, 9_000, "if(id % 3 < 2, id % 3, id % 999)", "id"
    )
    lagged_df = ordering.with_previous(
        distribution.rows, "key", ["id"], "id", "previous", [distribution]
    )
    assert _max_partition_fraction(lagged_df) < 1.5 / TASKS
    for row in lagged_df.collect():
        step = 3 if row.key < 2 else 999
        assert row.previous == (row.id - step if row.id >= step else None)


def test_staging_writes_to_checkpoint_dir(spark):
    files = staging.staged(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_staging_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_staging_dir(session)


def test_concurrent_actions_share_run_once_result(spark):
    action = mock.Mock(return_value=7)
    start_barrier = threading.Barrier(3, timeout=30)
    shared_action = run_once(action)

    def call_shared_action():
        start_barrier.wait()
        return shared_action()

    assert run_concurrently(
        spark, call_shared_action, call_shared_action, call_shared_action
    ) == [7, 7, 7]
    action.assert_called_once()


def test_salts_all_hot_keys_regardless_of_count(spark_at_scale):
    session = spark_at_scale.newSession()
    session.conf.set(SMALL_TABLE_BYTES.name, "0")
    session.conf.set(HOT_KEY_ROWS.name, "15")
    with mock.patch("bonusbook.plans.skew.task_count", return_value=20_000):
        distribution = _make_key_distribution(
            session, 100_000, "if(id < 50000, id % 2500, id)", "id"
        )
        salt = Salt.of(["key"], [distribution])
    assert len(salt.shares) == 2500
    assert distribution.rows.filter(salt.is_hot()).count() == 50_000


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = spark.range(400).selectExpr("id AS node", "id + 2 AS other")
    labels = dict(component_labels(edges_df).select("node", "label").collect())
    assert labels[0] != labels[1]
    assert labels == {node: labels[node % 2] for node in range(402)}
