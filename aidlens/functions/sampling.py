"""Deterministic hash-based sampling that depends only on a seed and a row's key.

Unlike ``rand`` and ``randomSplit``, results are independent of row order, partitioning and task
retries, and rows with the same key get the same value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def uniform(*key: Column | str, seed: int, purpose: str) -> Column:
    """Hash the key to a uniform value in [0, 1). Values for different purposes are independent."""
    return shiftrightunsigned(xxhash64(lit(f"{purpose}:{seed}"), *key), 11) / float(
        2**53
    )


def is_held_out(*key: Column | str, share: float, seed: int = DEFAULT_SEED) -> Column:
    """Check whether the key is in the holdout set, a random fraction ``share`` of all keys."""
    return uniform(*key, seed=seed, purpose="holdout") < share


def assign_fold(*key: Column | str, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a 0-based cross-validation fold, independently of :func:`is_held_out`."""
    return floor(uniform(*key, seed=seed, purpose="fold") * folds).cast("int")
