"""Cross-fitting: every row is predicted by a model that was fitted without the row's fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, explode, lit, pmod, xxhash64

NUM_FOLDS = 10


def assign_fold(key_col: str) -> Column:
    """Assign a fold by hashing the key, so it is deterministic across runs and retries."""
    return pmod(xxhash64(key_col), lit(NUM_FOLDS)).cast("int").alias("fold")


def replicate_to_other_folds(fold_sums: DataFrame) -> DataFrame:
    """Copy the sums of each ``fold`` to all other folds, so that one aggregation fits all the models."""
    return fold_sums.withColumn(
        "fold", explode(array_remove(lit(list(range(NUM_FOLDS))), col("fold")))
    )
