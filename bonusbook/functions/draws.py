"""Deterministic pseudorandom numbers.

Each value is a hash of the seed and the row key. Unlike ``rand(seed)``, the result is independent
of partitioning and stable across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, namespace: str, *key_columns: Column | str) -> Column:
    """Sample uniformly from [0, 1). Samples in different namespaces are independent."""
    row_hash = F.xxhash64(F.lit(f"{seed}:{namespace}"), *key_columns)
    return F.shiftrightunsigned(row_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def uniform_choice(options: Sequence[str], sample: Column) -> Column:
    """Select one of ``options`` with equal probability, given a uniform sample from [0, 1)."""
    return F.get(F.lit(list(options)), F.floor(sample * len(options)).cast("int"))
