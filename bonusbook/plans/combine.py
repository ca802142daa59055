"""Helpers for combining multiple DataFrames or condition matches into one DataFrame."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bonusbook.functions.conditions import any_of


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Their column names must not overlap."""
    unioned = union_all(summaries)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def explode_matches(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition name in ``label_col``.

    The input is scanned once, regardless of the number of conditions.
    """
    labels = [F.when(condition, name) for name, condition in conditions.items()]
    return (
        df.filter(any_of(conditions.values()))
        .withColumn(label_col, F.explode(F.array(*labels)))
        .filter(F.col(label_col).isNotNull())
    )
