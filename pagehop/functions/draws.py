"""Deterministic pseudorandom values derived from a seed and row contents.

Unlike ``rand``, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def uniform_random_int(
    upper_bound: int, seed: int, salt: str, *cols: Column | str
) -> Column:
    """Return a uniform integer in ``[0, upper_bound)``. Different salts give independent values."""
    return pmod(xxhash64(lit(f"{seed}/{salt}"), *cols), lit(upper_bound))
