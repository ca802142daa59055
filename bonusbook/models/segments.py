"""Cluster employees by their monthly target attainment profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusbook.models.profiles import capped_attainment, is_usable, yearly_profiles
from bonusbook.plans.staging import staged
from bonusbook.rules import MONTHS

SEGMENT_COUNT = 4

_MOST_STARTS = 10


def _fit(profiles: DataFrame, num_clusters: int, attempt: int) -> KMeansModel:
    """Fit k-means on weighted profiles. Retries use random distinct rows as initial centroids."""
    init_mode = "random" if attempt else "k-means||"
    return KMeans(
        k=num_clusters,
        weightCol="count",
        initMode=init_mode,
        seed=attempt,
        maxIter=100,
        tol=1e-3,
    ).fit(profiles)


def attainment_segments(
    employee_months: DataFrame, num_segments: int = SEGMENT_COUNT
) -> DataFrame:
    """Assign a ``segment`` to each employee with twelve usable months, by k-means on attainment.

    ``employee_months`` holds the first sale and target per employee and month. Returns fewer than
    ``num_segments`` segments only if there are fewer distinct profiles. Raises ``RuntimeError`` if
    every attempt produces an empty cluster.
    """
    profiles = yearly_profiles(
        employee_months.filter(is_usable()),
        F.count("*").alias("usable_months"),
        F.avg("attainment").alias("mean_attainment"),
        attainment=capped_attainment(),
    ).filter(F.col("usable_months") == len(MONTHS))
    features = array_to_vector(F.col("attainment")).alias("features")

    distinct_profiles = staged(profiles.groupBy("attainment").count()).select(
        features, "count"
    )
    num_clusters = min(num_segments, distinct_profiles.count())
    if num_clusters < 2:
        return profiles.select("emp_id", "mean_attainment", F.lit(0).alias("segment"))
    for attempt in range(_MOST_STARTS):
        model = _fit(distinct_profiles, num_clusters, attempt)
        if all(model.summary.clusterSizes):
            break
    else:
        raise RuntimeError(
            f"K-means left a segment empty in each of {_MOST_STARTS} starts."
        )
    predictions = model.transform(
        profiles.select("emp_id", "mean_attainment", features)
    )
    return predictions.select(
        "emp_id", "mean_attainment", F.col("prediction").alias("segment")
    )
