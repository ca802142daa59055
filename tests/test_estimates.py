"""Tests comparing sketches and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from bonusbook.operators import sketches
from bonusbook.queries import analysis, quality
from tests.support import brute_force
from tests.support.compare import to_multiset
from tests.support.tables import (
    generate_dirty_year,
    shuffle_rows,
    with_ids,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module", params=["dirty_dir", "large_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def entries(data_dir):
    return brute_force.ledger(brute_force.read_tables(data_dir))


def test_headcounts_are_accurate_and_match_stored_sketches(
    spark, data_dir, entries, tmp_path
):
    grains = {
        "region_month": lambda entry: (entry.region, entry.month),
        "region": lambda entry: (entry.region, None),
        "month": lambda entry: (None, entry.month),
        "all": lambda entry: (None, None),
    }
    entries_with_region = [entry for entry in entries if entry.region is not None]
    groups = {
        (grain, *key): group
        for grain, key_fn in grains.items()
        for key, group in brute_force.group_by_key(entries_with_region, key_fn).items()
    }
    rows = analysis.approx_headcount(spark, data_dir, str(tmp_path)).collect()

    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (*key, len(group)) for key, group in groups.items()
    )
    for row in rows:
        exact_count = len({entry.emp_id for entry in groups[row[:3]]})
        assert row.headcount == pytest.approx(exact_count, rel=0.05, abs=2)
    sketches_df = spark.read.parquet(str(tmp_path / "headcount_sketches"))
    assert to_multiset(sketches.headcounts(sketches_df)) == to_multiset(rows)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir, entries):
    by_role = brute_force.group_by_key(
        [e for e in entries if e.role is not None], lambda e: e.role
    )
    payouts = {
        role: sorted(entry.payout for entry in group) for role, group in by_role.items()
    }
    rows = analysis.approx_payout_quantiles(spark, data_dir).collect()

    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (role, percentile, len(group))
        for role, group in by_role.items()
        for percentile in (10, 25, 50, 75, 90, 99)
    )
    for role, percentile, row_count, payout in rows:
        min_rank = bisect_left(payouts[role], payout) + 1
        max_rank = bisect_right(payouts[role], payout)
        tolerance = row_count / 1000 + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= percentile * row_count / 100 <= max_rank + tolerance
        )


def test_audit_sample_is_proportionally_stratified(spark, data_dir, entries):
    sizes = Counter((entry.region, entry.role) for entry in entries)
    quotas = {stratum: math.ceil(size / 50) for stratum, size in sizes.items()}
    sample = analysis.audit_sample(spark, data_dir).collect()

    assert Counter((row.region, row.role) for row in sample) == quotas
    population = to_multiset(
        (*e[:4], e.region, e.role, e.month, e.payout) for e in entries
    )
    assert to_multiset(row[:8] for row in sample) <= population
    for row in sample:
        stratum = (row.region, row.role)
        assert (row.stratum_rows, row.weight) == (
            sizes[stratum],
            sizes[stratum] / quotas[stratum],
        )
    if len(sample) >= 5000:
        estimate = sum(float(row.payout) * row.weight for row in sample)
        assert estimate == pytest.approx(
            float(sum(entry.payout for entry in entries)), rel=0.1
        )


def test_audit_sample_is_deterministic_per_seed(
    spark, spark_at_scale, dirty_dir, tmp_path
):
    sample = to_multiset(analysis.audit_sample(spark, dirty_dir))
    reordered_dir = write_tables(tmp_path, **shuffle_rows(generate_dirty_year()))
    assert to_multiset(analysis.audit_sample(spark_at_scale, reordered_dir)) == sample
    assert to_multiset(analysis.audit_sample(spark, dirty_dir, seed=2)) != sample


def test_frequent_submitters_meet_minimum_support(spark, tmp_path):
    ids = (
        ["house"] * 3000
        + ["busy"] * 10
        + ["nearly"] * 9
        + [f"E{n}" for n in range(6981)]
    )
    sales = with_ids([(emp_id,) for emp_id in ids + [None] * 500])
    frequent_df = quality.frequent_submitters(
        spark, write_tables(tmp_path, sales_actuals=sales)
    )
    assert sorted(frequent_df.collect()) == [
        ("busy", 10, 10_000),
        ("house", 3000, 10_000),
    ]
