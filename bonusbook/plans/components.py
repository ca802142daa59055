"""Distributed connected components for graphs of any size."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.plans.joins import NUMERIC_ROW_WEIGHT, skew_aware_join
from bonusbook.plans.sizing import num_output_partitions
from bonusbook.plans.staging import staged


def apply_labels(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each ``node`` in ``column`` with its ``label`` from the staged ``labels``, if any."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("label").alias("renamed")
    )
    joined = skew_aware_join(df, mapping, [column], "left", weight=NUMERIC_ROW_WEIGHT)
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each node in the (``node``, ``other``) edges with its component's representative.

    Each iteration contracts the graph by mapping every node to the lowest-ranked of itself and its
    neighbours, then dropping self-loops. The first iteration ranks by value, which resolves star
    graphs immediately. Later ones rank by a new hash, which shrinks any graph by a constant factor.
    Partial aggregation and adaptive joins handle high-degree nodes, and each iteration is staged
    to truncate lineage.
    """
    edges, mappings = staged(edges), []
    for iteration in count():
        endpoints = F.array("node", "other")
        num_partitions = num_output_partitions(edges)
        neighbours = edges.select(
            endpoints.alias("ends"), F.explode(endpoints).alias("node")
        ).select("node", F.explode("ends").alias("near"))
        representative = F.min_by(
            "near", F.xxhash64("near", F.lit(iteration)) if iteration else "near"
        )
        labels = neighbours.groupBy("node").agg(representative.alias("label"))
        mappings.append(staged(labels.coalesce(num_partitions)))
        contracted = apply_labels(
            apply_labels(edges, "node", mappings[-1]), "other", mappings[-1]
        )
        edges = staged(
            contracted.filter(F.col("node") != F.col("other"))
            .distinct()
            .coalesce(num_partitions)
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    while mappings:
        labels = staged(apply_labels(mappings.pop(), "label", labels))
    return labels
