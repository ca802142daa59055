"""Generate synthetic data at any scale and inject known defects into synthetic or real sales."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusbook.functions.conditions import any_of, all_not_null
from bonusbook.functions.draws import uniform_choice, uniform
from bonusbook.functions.money import MONEY_TYPE, money_lit
from bonusbook.functions.months import month_names
from bonusbook.plans.ordering import with_row_number
from bonusbook.plans.sizing import task_count
from bonusbook.rules import DEFAULT_RULES, MONTHS, Rules

DEFAULT_SEED = 42
# The default defects reference employee IDs up to E012.
MIN_EMPLOYEES = 12

# Sales range from 80% of the lowest target to 130% of the highest.
SALES_RANGE_PCT = (80, 130)

_EMPLOYEES_PER_TASK = 400_000


@dataclass(frozen=True)
class Defects:
    """Defects to inject and the rows they affect. The defaults trigger every check."""

    spike_at: tuple[str, str] = ("E005", "Sep")
    spike_amount: int = 245_000
    negative_at: tuple[str, str] = ("E012", "Mar")
    negative_amount: int = -5_000
    copies_of: tuple[tuple[str, str], ...] = (("E001", "Jan"), ("E001", "Feb"))
    missing_count: int = 3
    missing_seed: int = 7


DEFAULT_DEFECTS = Defects()


def employees(
    spark: SparkSession,
    count: int,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Generate employees 1 to ``count`` with uniformly distributed regions and roles."""
    parallelism = min(spark.sparkContext.defaultParallelism, task_count(spark))
    num_partitions = max(parallelism, count // _EMPLOYEES_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions).select(
        F.col("id").alias("emp_row"),
        F.format_string("E%03d", "id").alias("emp_id"),
        F.format_string("Employee %d", "id").alias("name"),
        uniform_choice(rules.regions, uniform(seed, "region", "id")).alias("region"),
        uniform_choice(rules.roles, uniform(seed, "role", "id")).alias("role"),
    )


def _random_dollar_amount(
    rules: Rules, rand: Column, low_pct: int = 100, high_pct: int = 100
) -> Column:
    """Sample an amount from the role's target range, with bounds scaled by the given percentages."""
    ranges = {role: bounds for role, *bounds in rules.target_ranges}
    if missing_roles := set(rules.roles) - set(ranges):
        raise ValueError(
            f"target_ranges has none for the roles {sorted(missing_roles)}."
        )

    def scale_bound(index: int, pct: int) -> Column:
        scaled_bounds = F.lit(
            [bounds[index] * pct // 100 for bounds in ranges.values()]
        )
        return F.map_from_arrays(F.lit(list(ranges)), scaled_bounds)[F.col("role")]

    low = scale_bound(0, low_pct)
    high = scale_bound(1, high_pct)
    return (low + F.floor(rand * (high - low))).cast(MONEY_TYPE)


def employee_months(
    employees_df: DataFrame, seed: int = DEFAULT_SEED, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Generate 12 monthly rows per employee with independently sampled targets and sales."""
    row_id = (F.col("emp_row") - 1) * len(MONTHS) + F.col("month_index") + 1
    generated_columns = {
        "target_id": row_id,
        "target": _random_dollar_amount(rules, uniform(seed, "target", row_id)),
        "sale_id": row_id,
        "sales": _random_dollar_amount(
            rules, uniform(seed, "sales", row_id), *SALES_RANGE_PCT
        ),
    }
    grid = employees_df.select(
        "*", F.posexplode(month_names()).alias("month_index", "month")
    )
    return grid.withColumns(generated_columns).drop("month_index")


def _matches_key(key: tuple[str, str]) -> Column:
    emp_id, month = key
    return F.col("emp_id").eqNullSafe(emp_id) & F.col("month").eqNullSafe(month)


def _sample_sale_ids(sales: DataFrame, count: int, seed: int) -> list[int]:
    """Sample ``count`` sale IDs deterministically by taking the lowest seeded random values."""
    randomized = sales.select("sale_id").orderBy(
        uniform(seed, "missing", "sale_id"), "sale_id"
    )
    return [sale.sale_id for sale in randomized.take(count)]


def plant_defects(sales: DataFrame, defects: Defects = DEFAULT_DEFECTS) -> DataFrame:
    """Inject a spike, a negative amount, null amounts and duplicates, labeled in ``defect``.

    Duplicates get IDs above the current maximum. Only otherwise unaffected sales are nulled.
    """
    is_spike = _matches_key(defects.spike_at)
    is_negative = _matches_key(defects.negative_at)
    is_duplicated = any_of(map(_matches_key, defects.copies_of))
    unaffected = sales.filter(
        ~is_spike & ~is_negative & ~is_duplicated & all_not_null("sales")
    )
    ids_to_null = _sample_sale_ids(
        unaffected, defects.missing_count, defects.missing_seed
    )
    is_missing = F.col("sale_id").isin(ids_to_null)

    amount = (
        F.when(is_spike, money_lit(defects.spike_amount))
        .when(is_negative, money_lit(defects.negative_amount))
        .when(~is_missing, F.col("sales"))
    )
    defect = (
        F.when(is_spike, "SPIKE")
        .when(is_negative, "NEGATIVE")
        .when(is_missing, "MISSING")
    )
    originals = sales.withColumns({"sales": amount, "defect": defect})

    max_id = F.lit(sales.agg(F.max("sale_id")).first()[0]).cast("bigint")
    duplicates = with_row_number(
        sales.filter(is_duplicated), ["sale_id"], "copy_no"
    ).withColumns({"sale_id": max_id + F.col("copy_no"), "defect": F.lit("DUPLICATE")})
    return originals.unionByName(duplicates.drop("copy_no"))
