"""Read-only data quality checks for missing, duplicate and invalid entries in the raw inputs.

All counts derive from two DataFrames: :func:`cell_counts`, which scans each input once, and
:func:`duplicate_groups`, which requires one shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusbook.functions.conditions import any_of, all_not_null, is_null_or_not_in
from bonusbook.functions.formats import dash_if_null, format_trimmed
from bonusbook.plans.combine import explode_matches, union_all
from bonusbook.plans.grouping import aggregate_by_key
from bonusbook.plans.joins import equi_join
from bonusbook.plans.ordering import top_n
from bonusbook.rules import DEFAULT_RULES, MONTHS, Rules
from bonusbook.sources.datasets import DATASETS, EMPLOYEES, SALES, TEXT_COLUMNS, Dataset
from bonusbook.sources.inputs import Inputs, get_key_distribution

DUPLICATE_SAMPLE_SIZE = 10
INVALID_SAMPLE_SIZE = 5

# Checklist rows keyed by issue type: (check name, source file, action taken).
_CHECKLIST = {
    "missing": (
        "Missing Values",
        "sales.csv",
        "Rows excluded from incentive calculation",
    ),
    "duplicates": (
        "Duplicate Rows",
        "sales.csv",
        "Duplicates dropped (keep first occurrence)",
    ),
    "negative_sales": (
        "Negative Sales",
        "sales.csv",
        "Flagged as anomaly, excluded from payout",
    ),
    "invalid_regions": (
        "Invalid Regions",
        "employees.csv",
        "Checked against: {regions}",
    ),
    "invalid_roles": ("Invalid Roles", "employees.csv", "Checked against: {roles}"),
}
_UNREADABLE = "unreadable_"
_VALUES = (*TEXT_COLUMNS, "amount")


def is_negative_sale() -> Column:
    """Return whether a sale is negative and has a non-null employee ID and month."""
    return (F.col("sales") < 0) & all_not_null("emp_id", "month")


def rule_failures(dataset: Dataset, rules: Rules) -> dict[str, Column]:
    """Map each of a dataset's validation rule names to its failure condition."""
    if dataset == SALES:
        return {
            "negative_sales": is_negative_sale(),
            "invalid_months_sales": is_null_or_not_in("month", MONTHS),
        }
    if dataset == EMPLOYEES:
        return {
            "invalid_regions": is_null_or_not_in("region", rules.regions),
            "invalid_roles": is_null_or_not_in("role", rules.roles),
        }
    return {}


def _unreadable_rule() -> Column:
    return F.concat(F.lit(_UNREADABLE), "dataset")


def rule_names(dataset: Dataset) -> list[str]:
    """List a dataset's rule names. The last covers malformed records and applies only to CSV."""
    return [*rule_failures(dataset, DEFAULT_RULES), f"{_UNREADABLE}{dataset.name}"]


def irregular_sales(sales: DataFrame, rules: Rules) -> DataFrame:
    """Return sales with a null or a rule violation.

    These are the only rows needed to count or list missing and invalid entries.
    """
    has_issue = ~all_not_null(*SALES.columns) | any_of(
        rule_failures(SALES, rules).values()
    )
    return SALES.own_columns(sales).filter(has_issue)


def _counts_by_name(conditions: dict[str, Column]) -> Column:
    counts = F.array(*map(F.count_if, conditions.values()))
    return F.map_from_arrays(F.lit(list(conditions)), counts).cast(
        "map<string, bigint>"
    )


def cell_counts(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return per-dataset maps of ``missing`` counts by column and ``invalid`` counts by rule."""

    def profile_dataset(dataset: Dataset, df: DataFrame) -> DataFrame:
        null_checks = {name: F.col(name).isNull() for name in dataset.columns}
        return df.agg(
            F.lit(dataset.name).alias("dataset"),
            _counts_by_name(null_checks).alias("missing"),
            _counts_by_name(rule_failures(dataset, rules)).alias("invalid"),
        )

    profile = union_all(profile_dataset(dataset, df) for dataset, df in inputs)
    if inputs.unreadable is None:
        return profile
    unreadable_counts = inputs.unreadable.groupBy("dataset").count()
    unreadable_map = F.create_map(_unreadable_rule(), F.zeroifnull("count"))
    return profile.join(unreadable_counts, "dataset", "left").select(
        "dataset", "missing", F.map_concat("invalid", unreadable_map).alias("invalid")
    )


def _total_missing() -> Column:
    return F.aggregate(
        F.map_values("missing"), F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )


def missing_profile(profile: DataFrame) -> DataFrame:
    """Return nonzero null counts per business column. A dataset with no nulls still gets a row."""
    columns_with_nulls = F.map_filter("missing", lambda _, count: count > 0)
    return profile.select(
        "dataset",
        F.explode_outer(columns_with_nulls).alias("column_name", "count"),
        F.zeroifnull("count").alias("missing"),
        _total_missing().alias("total_missing"),
    ).drop("count")


def invalid_counts(profile: DataFrame) -> DataFrame:
    """Return the violation count for each rule, including rules with no violations."""
    return profile.select(F.explode("invalid").alias("rule", "count"))


def duplicate_groups(inputs: Inputs) -> DataFrame:
    """Find duplicates on all business columns, returning each group's size ``n`` and first row."""

    def find_duplicates(dataset: Dataset, df: DataFrame) -> DataFrame:
        first_id = F.min(dataset.row_id).alias(dataset.row_id)
        distribution = (
            inputs.sales_load if dataset == SALES else get_key_distribution(dataset, df)
        )
        group_counts = aggregate_by_key(
            distribution,
            lambda rows: rows.groupBy(*dataset.columns).agg(
                first_id, F.count("*").alias("n")
            ),
        )
        return dataset.in_common_layout(group_counts.filter(F.col("n") > 1), "n")

    return union_all(find_duplicates(dataset, df) for dataset, df in inputs)


def duplicate_counts(groups: DataFrame) -> DataFrame:
    """Count rows in :func:`duplicate_groups` per dataset, excluding each first occurrence."""
    names = [dataset.name for dataset in DATASETS]
    count_exprs = (
        F.zeroifnull(F.sum(F.when(F.col("dataset") == name, F.col("n") - 1))).alias(
            name
        )
        for name in names
    )
    return groups.agg(*count_exprs).unpivot([], names, "dataset", "duplicates")


def duplicate_sample(
    inputs: Inputs, groups: DataFrame, size: int = DUPLICATE_SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``size`` duplicate rows per dataset, including first occurrences.

    These rows all belong to the ``size`` groups with the lowest row IDs, so only those are joined.
    """

    def sample_dataset(dataset: Dataset, df: DataFrame) -> DataFrame:
        first_groups = (
            dataset.from_common_layout(groups).orderBy(dataset.row_id).limit(size)
        )
        duplicates = equi_join(
            df,
            F.broadcast(first_groups),
            dataset.columns,
            "left_semi",
            match_nulls=True,
        )
        return top_n(dataset.in_common_layout(duplicates), ["row_id"], size)

    samples = union_all(sample_dataset(dataset, df) for dataset, df in inputs)
    return samples.select("dataset", "position", "row_id", *_VALUES)


def invalid_entries(inputs: Inputs, rules: Rules) -> DataFrame:
    """Return raw rows with a negative amount or invalid region, role or month, once per violation.

    Malformed CSV records are also included.
    """
    violations = union_all(
        dataset.in_common_layout(explode_matches(df, conditions, "rule"), "rule")
        for dataset, df in inputs
        if (conditions := rule_failures(dataset, rules))
    )
    if inputs.unreadable is not None:
        violations = union_all(
            [violations, inputs.unreadable.withColumn("rule", _unreadable_rule())]
        )
    return violations.select(
        "rule", "row_id", *TEXT_COLUMNS, F.col("amount").alias("sales")
    )


def invalid_samples(
    inputs: Inputs, rules: Rules, size: int = INVALID_SAMPLE_SIZE
) -> DataFrame:
    """Return each rule's first ``size`` violations, formatted for display, with its total count."""

    def sample_violations(rule: str, violations: DataFrame) -> DataFrame:
        return top_n(violations, ["row_id"], size).select(
            F.lit(rule.replace("_", " ")).alias("rule"),
            "position",
            violations.agg(F.count("*")).scalar().alias("rule_count"),
            dash_if_null("emp_id").alias("emp_id"),
            dash_if_null("month").alias("month"),
            dash_if_null(
                F.coalesce(format_trimmed(F.col("amount"), 2), "region", "role")
            ).alias("shown_value"),
        )

    return union_all(
        sample_violations(rule, dataset.in_common_layout(df.filter(condition)))
        for dataset, df in inputs
        for rule, condition in rule_failures(dataset, rules).items()
    )


def _issue_counts(profile: DataFrame, groups: DataFrame) -> DataFrame:
    """Return partial missing, duplicate and invalid counts, to be summed by ``rule``."""
    by_rule = F.map_concat("invalid", F.create_map(F.lit("missing"), _total_missing()))
    duplicates = groups.select(
        F.lit("duplicates").alias("rule"), (F.col("n") - 1).alias("count")
    )
    return profile.select(F.explode(by_rule).alias("rule", "count")).unionByName(
        duplicates
    )


def _count_issues_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))


def summary(profile: DataFrame, groups: DataFrame) -> DataFrame:
    """Return missing, duplicate and invalid totals across all inputs, with an overall status."""
    rule = F.col("rule")
    return _issue_counts(profile, groups).agg(
        _count_issues_where(rule == "missing").alias("total_missing_values"),
        _count_issues_where(rule == "duplicates").alias("total_duplicate_rows"),
        _count_issues_where(~rule.isin("missing", "duplicates")).alias(
            "total_invalid_entries"
        ),
        F.when(F.sum("count") > 0, "ISSUES FOUND")
        .otherwise("CLEAN")
        .alias("overall_status"),
    )


def checklist(profile: DataFrame, groups: DataFrame, rules: Rules) -> DataFrame:
    """Return the five data quality checks with issue counts and the action the payout run takes.

    The first two checks cover all three datasets.
    """
    allowed_values = {
        "regions": "/".join(rules.regions),
        "roles": "/".join(rules.roles),
    }
    checks = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("check_name"),
            F.lit(file_name).alias("dataset"),
            _count_issues_where(F.col("rule") == rule).alias("issue_count"),
            F.lit(action.format(**allowed_values)).alias("action_taken"),
        )
        for position, (rule, (name, file_name, action)) in enumerate(
            _CHECKLIST.items(), start=1
        )
    ]
    results = _issue_counts(profile, groups).agg(F.array(*checks).alias("lines"))
    return results.select(F.inline("lines"))
