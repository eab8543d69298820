"""Small shared pieces of the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, key: str, label: str, rows_per_label: int) -> DataFrame:
    """At most ``rows_per_label`` rows of each non-null label, chosen by a hash of the key."""
    chosen = rows.where(F.col(label).isNotNull()).withColumn("part", F.pmod(F.xxhash64(F.lit(1), F.col(key)), F.lit(64)))
    # Cut in parts first, so that no task sorts all rows of a frequent label.
    for group in ([label, "part"], [label]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64(F.col(key)), key)
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_label)
    return chosen.drop("place", "part")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
