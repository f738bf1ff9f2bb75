"""Holdout and cross-validation helpers that keep scored rows out of the training data."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

# Default cutoff for time-based splits: models train on data before this date.
CUTOFF = date(2022, 1, 1)

FOLDS = 5

# Effectively no iteration limit, so training stops on the convergence tolerance.
UNBOUNDED_MAX_ITER = 2**31 - 1


def assign_fold(key: str) -> Column:
    """Assign a fold by hashing ``key``. Each fold is scored by a model trained on all the others."""
    return pmod(F.hash(key), FOLDS)
