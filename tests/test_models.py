"""Tests for model outputs: row coverage, accuracy and absence of data leakage."""

import math
import random
from statistics import fmean

import numpy as np
import pytest

from bonusbook.queries import learned
from bonusbook.rules import MONTHS
from bonusbook.sources.tables import read_table
from tests.support import brute_force
from tests.support.brute_force import area_under_roc
from tests.support.compare import to_multiset
from tests.support.tables import generate_dirty_year, tables_from_months, write_tables

QUERIES = [
    learned.seasonal_factors,
    learned.payout_forecast,
    learned.impute_missing_sales,
    learned.attainment_segments,
    learned.sale_error_model,
    learned.learned_anomaly_score,
]


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def dirty_years():
    return brute_force.build_employee_years(generate_dirty_year())


def _write_perturbed_sales(folder, predicate):
    """Write the dirty dataset, replacing the amount of each valid sale matching the predicate."""
    tables = generate_dirty_year()
    tables["sales_actuals"] = [
        (
            (*sale[:3], 77_777)
            if sale[3] is not None and sale[3] >= 0 and predicate(sale)
            else sale
        )
        for sale in tables["sales_actuals"]
    ]
    return write_tables(folder, **tables)


def _relative_mae(rows, actual_col, prediction_col):
    """Return the mean absolute error relative to a baseline that predicts the sales target."""

    def mae(column):
        return fmean(abs(float(row[actual_col]) - float(row[column])) for row in rows)

    return mae(prediction_col) / mae("target")


@pytest.mark.parametrize("query", QUERIES)
def test_empty_inputs_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def _fit_seasonal_factors(years):
    sales, targets = (
        np.array(
            [
                [float(getattr(m, name)) if m.is_usable else 0 for m in year]
                for year in years
            ]
        )
        for name in ("sales", "target")
    )
    factors = np.ones(len(MONTHS))
    for _ in range(1_000_000):
        levels = sales.sum(axis=1) / (targets @ factors)
        previous = factors
        factors = sales.sum(axis=0) / (levels @ targets)
        if np.allclose(previous, factors, rtol=1e-13, atol=0):
            break
    return factors / factors.mean()


@pytest.mark.parametrize("folder", ["sample_dir", "dirty_dir"])
def test_seasonal_factors_match_iterative_proportional_fitting(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    years = brute_force.build_employee_years(brute_force.read_tables(data_dir)).values()
    years = [year for year in years if any(month.is_usable for month in year)]
    rows = learned.seasonal_factors(spark, data_dir).collect()

    assert [row.factor for row in rows] == pytest.approx(
        _fit_seasonal_factors(years), abs=1e-7
    )
    for row, name, months in zip(rows, MONTHS, zip(*years, strict=True), strict=True):
        usable = [month for month in months if month.is_usable]
        assert row[:4] == (
            name,
            len(usable),
            sum(m.sales for m in usable),
            sum(m.target for m in usable),
        )


def test_seasonal_factors_are_recovered_with_minimal_employee_overlap(spark, tmp_path):
    factors = {"Jan": 0.5, "Feb": 1.0, "Mar": 0.0, "Nov": 1.5, "Dec": 2.0}
    employees = {f"early {n}": (1, ["Jan", "Feb", "Mar"]) for n in range(200)}
    employees |= {f"late {n}": (3, ["Nov", "Dec"]) for n in range(200)} | {
        "both": (2, ["Feb", "Nov"])
    }
    months = [
        (emp_id, month, 1000 * level * factors[month], 1000)
        for emp_id, (level, active_months) in employees.items()
        for month in active_months
    ]
    rows = learned.seasonal_factors(
        spark, write_tables(tmp_path, **tables_from_months(*months))
    ).collect()
    assert {row.month: row.factor for row in rows} == pytest.approx(factors, abs=1e-7)


def test_seasonal_factors_converge_with_extreme_placeholder_values(spark, tmp_path):
    rng = random.Random(5)
    amounts = [1] * 3 + [1000] * 90 + [10**13] * 2
    sales, targets = (
        np.array(rng.choices(amounts, k=1200)).reshape(100, 12) for _ in range(2)
    )
    months = [
        (f"E{n}", MONTHS[m], sales[n, m], targets[n, m]) for n, m in np.ndindex(100, 12)
    ]
    rows = learned.seasonal_factors(
        spark, write_tables(tmp_path, **tables_from_months(*months))
    ).collect()

    factors = np.array([row.factor for row in rows])
    levels = sales.sum(axis=1) / (targets @ factors)
    assert factors * (levels @ targets) == pytest.approx(sales.sum(axis=0), rel=1e-7)
    assert factors.mean() == pytest.approx(1)


@pytest.mark.parametrize(
    "amounts", [[5], [0, 0], [5, 9]], ids=["one", "no sales", "unconnected"]
)
def test_unidentifiable_seasonal_factors_default_to_one(spark, tmp_path, amounts):
    months = [(f"E{n}", MONTHS[n], sales, 10) for n, sales in enumerate(amounts)]
    rows = learned.seasonal_factors(
        spark, write_tables(tmp_path, **tables_from_months(*months))
    ).collect()
    assert [row.factor for row in rows] == [1] * len(amounts)


def test_forecast_covers_employees_with_history_without_leaking_december_sales(
    spark, spark_at_scale, dirty_dir, dirty_years, tmp_path
):
    rows = learned.payout_forecast(spark, dirty_dir).orderBy("emp_id").collect()
    assert [row[:3] for row in rows] == [
        (emp_id, december.target, december.sales if december.is_usable else None)
        for emp_id, (*history, december) in dirty_years.items()
        if december.has_target and sum(month.is_usable for month in history) >= 3
    ]
    for row in rows:
        assert 0 <= row.hit_probability <= 1
        assert (
            0
            <= row.predicted_sales * 0.05
            <= row.predicted_payout
            <= row.predicted_sales * 0.1
        )

    perturbed_dir = _write_perturbed_sales(tmp_path, lambda sale: sale[2] == "Dec")
    rerun_rows = (
        learned.payout_forecast(spark_at_scale, perturbed_dir)
        .orderBy("emp_id")
        .collect()
    )
    assert np.allclose(
        [row[3:] for row in rerun_rows], [row[3:] for row in rows], rtol=1e-9
    )


def test_forecast_outperforms_sales_target_baseline(spark, medium_dir):
    rows = (
        learned.payout_forecast(spark, medium_dir)
        .filter("actual_sales IS NOT NULL")
        .collect()
    )
    assert _relative_mae(rows, "actual_sales", "predicted_sales") <= 0.9
    assert (
        area_under_roc([(r.hit_probability, r.actual_sales > r.target) for r in rows])
        >= 0.7
    )
    actual_payout = sum(
        float(r.actual_sales) * (0.1 if r.actual_sales > r.target else 0.05)
        for r in rows
    )
    assert sum(row.predicted_payout for row in rows) == pytest.approx(
        actual_payout, rel=0.07
    )


def test_imputation_covers_missing_sales_without_holdout_leakage(
    spark, spark_at_scale, dirty_dir, dirty_years, tmp_path
):
    rows = learned.impute_missing_sales(spark, dirty_dir).orderBy("sale_id").collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        (
            month.sale_id,
            "HOLDOUT" if month.is_usable else "TO_FILL",
            emp_id,
            name,
            *month[1:],
        )
        for emp_id, year in dirty_years.items()
        for name, month in zip(MONTHS, year, strict=True)
        if month.sale_id
        and month.has_target
        and (not month.is_usable or month.sale_id % 20 == 0)
    )
    estimates = [row.estimated_sales for row in rows]
    assert all(0 <= estimate < math.inf for estimate in estimates)

    perturbed_dir = _write_perturbed_sales(tmp_path, lambda sale: sale[0] % 20 == 0)
    rerun_rows = (
        learned.impute_missing_sales(spark_at_scale, perturbed_dir)
        .orderBy("sale_id")
        .collect()
    )
    assert [row.estimated_sales for row in rerun_rows] == pytest.approx(
        estimates, rel=1e-9
    )


def test_imputation_outperforms_sales_target_baseline(spark, medium_dir):
    rows = (
        learned.impute_missing_sales(spark, medium_dir)
        .filter("kind = 'HOLDOUT'")
        .collect()
    )
    assert _relative_mae(rows, "sales", "estimated_sales") <= 0.9


def test_imputation_falls_back_to_sales_target_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, **tables_from_months(("E1", "Jan", None, 500)))
    assert learned.impute_missing_sales(spark, data_dir).first().estimated_sales == 500


@pytest.mark.parametrize("folder", ["sample_dir", "medium_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    years = brute_force.build_employee_years(brute_force.read_tables(data_dir))
    complete = {
        emp_id: year for emp_id, year in years.items() if all(m.is_usable for m in year)
    }
    profiles = np.array(
        [[min(float(m.sales / m.target), 2) for m in y] for y in complete.values()]
    )
    rows = learned.attainment_segments(spark, data_dir).orderBy("emp_id").collect()

    assert [row.emp_id for row in rows] == list(complete)
    assert [row.mean_attainment for row in rows] == pytest.approx(profiles.mean(axis=1))
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.75 * total_sum_of_squares


@pytest.mark.parametrize(
    "levels", [[90] * 5, [90] * 60 + [91, 300, 400], [90] * 60 + [1, 2, 3, 4]]
)
def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path, levels):
    months = [
        (f"E{n}", month, level, 100)
        for n, level in enumerate(levels)
        for month in MONTHS
    ]
    months += [
        ("a gap", month, None if month == "May" else 50, 100) for month in MONTHS
    ]
    df = learned.attainment_segments(
        spark, write_tables(tmp_path, **tables_from_months(*months))
    )
    segments = {row[1:] for row in df.collect()}
    distinct_count = len({min(level, 200) for level in levels})
    assert len(segments) == distinct_count
    assert {segment for _, segment in segments} == set(range(min(distinct_count, 4)))


def test_every_sale_is_scored_without_label_leakage(
    spark, spark_at_scale, dirty_dir, tmp_path
):
    tables = generate_dirty_year()
    audits = sorted(tables["sale_audits"])
    label_pairs = ((sale_id, is_error) for _, sale_id, _, is_error, _ in audits)
    labels = dict(pair for pair in label_pairs if None not in pair)

    def get_split(sale_id):
        return (
            "UNLABELLED"
            if sale_id not in labels
            else "TRAIN" if sale_id % 4 else "TEST"
        )

    rows = learned.sale_error_model(spark, dirty_dir).orderBy("sale_id").collect()
    sale_ids = sorted(sale[0] for sale in tables["sales_actuals"])
    assert [row[:3] for row in rows] == [
        (n, get_split(n), labels.get(n)) for n in sale_ids
    ]
    scores = [row.error_probability for row in rows]
    assert all(0 <= score <= 1 for score in scores)

    tables["sale_audits"] = [
        (
            (*audit[:3], not audit[3], "other note")
            if get_split(audit[1]) == "TEST"
            else audit
        )
        for audit in audits
    ]
    rerun_df = learned.sale_error_model(
        spark_at_scale, write_tables(tmp_path, **tables)
    )
    assert [row[-1] for row in rerun_df.orderBy("sale_id").collect()] == pytest.approx(
        scores
    )


def test_error_model_meets_auc_threshold_on_test_split(spark, medium_dir):
    test_df = learned.sale_error_model(spark, medium_dir).filter("split = 'TEST'")
    assert (
        area_under_roc(test_df.select("error_probability", "label").collect()) >= 0.75
    )


@pytest.mark.parametrize("verdicts", [[], [True, True], [True, False]])
def test_error_model_returns_probabilities_with_insufficient_labels(
    spark, tmp_path, verdicts
):
    tables = tables_from_months(
        ("E1", "Jan", 5, 5), ("E2", "Jan", 5, 5), ("E3", "Jan", None, 5)
    )
    audits = [(n, n, None, is_error) for n, is_error in enumerate(verdicts, start=1)]
    df = learned.sale_error_model(
        spark, write_tables(tmp_path, **tables, sale_audits=audits)
    )
    assert [0 < row.error_probability < 1 for row in df.collect()] == [True] * 3


def test_every_payout_is_ranked_by_anomaly_score(spark_at_scale, dirty_dir):
    ranked_df = learned.learned_anomaly_score(spark_at_scale, dirty_dir)
    rows = ranked_df.orderBy("anomaly_rank").collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        e[:3] for e in brute_force.ledger(generate_dirty_year())
    )
    assert [row.anomaly_rank for row in rows] == list(range(1, len(rows) + 1))
    scores = [row.anomaly_score for row in rows]
    assert all(map(math.isfinite, scores))
    assert scores == sorted(scores, reverse=True)


def test_anomaly_score_flags_per_employee_outliers_not_seasonal_peaks(spark, tmp_path):
    rng = random.Random(3)
    injected_outliers = {("E0", "Mar"): 2, ("E39", "Jul"): 0.4}

    def generate_sales(emp_index, month):
        baseline = 1000 * (0.7 + emp_index / 40) * (1.15 if month == "Dec" else 1)
        return round(
            baseline
            * injected_outliers.get((f"E{emp_index}", month), rng.uniform(0.97, 1.03))
        )

    months = [
        (f"E{n}", month, generate_sales(n, month), 1000)
        for n in range(40)
        for month in MONTHS
    ]
    ranked_df = learned.learned_anomaly_score(
        spark, write_tables(tmp_path, **tables_from_months(*months))
    )
    top_anomalies = ranked_df.filter("anomaly_rank <= 2").collect()
    assert {(row.emp_id, row.month) for row in top_anomalies} == set(injected_outliers)
    assert {row.main_reason for row in top_anomalies} == {"SALES_FOR_HISTORY"}


def test_anomaly_score_predicts_audited_errors(spark, medium_dir):
    audits_df = read_table(spark, medium_dir, "sale_audits").filter(
        "is_error IS NOT NULL"
    )
    labelled_df = learned.learned_anomaly_score(spark, medium_dir).join(
        audits_df, "sale_id"
    )
    assert (
        area_under_roc(labelled_df.select("anomaly_score", "is_error").collect())
        >= 0.75
    )


def test_fit_raises_when_iterations_or_restarts_are_exhausted(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("bonusbook.models.seasonality.MOST_STEPS", 1)
    monkeypatch.setattr("bonusbook.models.segments._MOST_STARTS", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        learned.seasonal_factors(spark, sample_dir)
    with pytest.raises(RuntimeError, match="segment empty"):
        learned.attainment_segments(spark, sample_dir)
